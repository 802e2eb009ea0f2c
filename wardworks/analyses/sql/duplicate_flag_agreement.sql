-- The source's flag against the three-day rule.
SELECT
    sr_type,
    count(*) FILTER (is_duplicate AND is_repeat) AS both_flagged,
    count(*) FILTER (is_duplicate AND NOT is_repeat) AS source_only,
    count(*) FILTER (is_repeat AND NOT is_duplicate) AS rule_only,
    count(*) FILTER (NOT is_repeat AND NOT is_duplicate) AS neither,
    both_flagged / nullif(both_flagged + rule_only, 0) AS rule_precision,
    both_flagged / nullif(both_flagged + source_only, 0) AS rule_recall
FROM ${episode_members}
GROUP BY sr_type
