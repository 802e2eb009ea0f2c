-- A space stands for the end of a text, as no word holds one.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM ${lower_cased_documents} JOIN (SELECT doc_id, checksum % 10 = 0 AS held_out FROM ${id_checksums}) USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
