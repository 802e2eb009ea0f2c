-- The completed requests with a duration of 0 or more.
SELECT *, resolution_time_hours AS hours FROM ${mapped_requests} WHERE status = 'COMPLETED' AND hours >= 0
