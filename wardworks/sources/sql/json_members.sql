-- The top-level members of each valid record, the last of a repeated name; one null member for '{}'.
SELECT record_id, dataset_name, member.key AS name, member.value ->> '$' AS text, member.type
FROM (SELECT * FROM api_records WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)
LEFT JOIN LATERAL json_each(body) AS member ON true
QUALIFY row_number() OVER (PARTITION BY record_id, member.key ORDER BY member.id DESC) = 1
