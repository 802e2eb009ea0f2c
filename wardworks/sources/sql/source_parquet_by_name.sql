-- The upload under the declared columns.
SELECT * EXCLUDE (delivery_id, loaded_at) FROM raw_requests WHERE false
UNION ALL BY NAME
FROM ${upload_as_text}
