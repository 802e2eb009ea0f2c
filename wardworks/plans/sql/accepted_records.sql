-- The fetched records if all of them have a request number.
SELECT record_id AS delivery_id, * EXCLUDE (record_id, dataset_name)
FROM ${fetched_records}
QUALIFY bool_and(sr_number IS NOT NULL) OVER ()
