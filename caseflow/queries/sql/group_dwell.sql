-- Time per group in holding states and active work.
-- uses: trace_steps
SELECT coalesce(assignment_group, 'Unknown') AS assignment_group, incident_state, count(*) AS updates,
       count(DISTINCT number) AS tickets, coalesce(sum(step_duration_hrs), 0) AS total_hours,
       avg(step_duration_hrs) AS avg_hours, max(step_duration_hrs) AS max_hours
FROM trace_steps
WHERE is_waiting = 1 OR incident_state = 'Active'
GROUP BY 1, 2
