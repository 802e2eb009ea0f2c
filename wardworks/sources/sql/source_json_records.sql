-- The valid JSON records in the declared columns.
WITH named_fields AS (
    SELECT record_id, dataset_name, map_from_entries(list((coalesce(name, ''), text))) AS field
    FROM ${json_members}
    GROUP BY ALL
)
FROM ${spread_fields}
