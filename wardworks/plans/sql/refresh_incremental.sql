-- The stored requests after one daily run.
WITH batch AS (FROM ${accepted_records})
FROM ${merged_batch}
