-- The typed upload as text.
SELECT COLUMNS(* EXCLUDE (location))::VARCHAR, to_json(location)::VARCHAR AS location FROM upload_requests
