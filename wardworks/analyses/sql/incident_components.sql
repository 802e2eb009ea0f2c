-- Each request with the least request number that links and repeats connect it to.
WITH RECURSIVE episodes AS (
    SELECT sr_number, min(sr_number) OVER (PARTITION BY sr_type, street_address, episode_no) AS episode
    FROM ${episode_members}
), members AS (
    SELECT sr_number, parent_sr_number, created_date, coalesce(episode, sr_number) AS node
    FROM ${latest_requests} AS request LEFT JOIN episodes USING (sr_number)
), links AS (
    SELECT DISTINCT unnest([child.node, parent.node]) AS here, unnest([parent.node, child.node]) AS there
    FROM members AS child JOIN members AS parent ON parent.sr_number = child.parent_sr_number
), reached (node, start) AS (
    SELECT node, node FROM members
    UNION
    SELECT there, start FROM reached JOIN links ON here = node WHERE start < there
)
SELECT sr_number, incident_id, count(*) OVER incident AS incident_requests,
    min(created_date) OVER incident AS incident_started
FROM members JOIN (SELECT node, min(start) AS incident_id FROM reached GROUP BY node) AS named USING (node)
WINDOW incident AS (PARTITION BY incident_id)
