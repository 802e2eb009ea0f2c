-- The day of the latest load.
SELECT max(loaded_at)::DATE FROM raw_requests
