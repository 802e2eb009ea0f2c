-- The top of each chain of parents, walked step by step.
WITH RECURSIVE links AS (
    SELECT sr_number, parent_sr_number AS parent FROM ${latest_requests}
), walks (start, path, parent) AS (
    SELECT sr_number, [sr_number], parent FROM links WHERE parent IS NOT NULL
    UNION ALL
    SELECT start, list_append(path, links.sr_number), links.parent
    FROM walks JOIN links ON links.sr_number = walks.parent
    WHERE NOT list_contains(path, links.sr_number)
)
SELECT
    start AS sr_number,
    CASE WHEN parent IS NULL THEN 'resolved' WHEN list_contains(path, parent) THEN 'cycle' ELSE 'dangling' END
        AS outcome,
    if(outcome = 'cycle', NULL, path[-1]) AS root_sr_number,
    if(outcome = 'cycle', NULL, len(path) - 1) AS depth
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY start)
