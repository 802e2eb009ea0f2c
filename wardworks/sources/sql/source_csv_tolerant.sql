-- The usable export lines.
SELECT * EXCLUDE (reason, bad_column, line_text) FROM ${judged_lines} WHERE reason IS NULL
