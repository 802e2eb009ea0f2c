-- The stored requests of a batch build.
SELECT * EXCLUDE (loaded_at) FROM ${stored_requests}
