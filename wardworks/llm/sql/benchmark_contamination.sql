WITH docs AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${lower_cased_documents}
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS size
    FROM benchmark WHERE text IS NOT NULL
), windows AS (
    SELECT item_id, size, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
