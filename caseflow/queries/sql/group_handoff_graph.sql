-- Handoffs between groups.
-- uses: trace_steps, case_matrix
SELECT coalesce(assignment_group, 'Unknown') AS from_group, next_group AS to_group, count(*) AS handoffs,
       count(DISTINCT number) AS tickets, count(DISTINCT number) FILTER (is_breached = 1) AS breached_tickets,
       avg(step_duration_hrs) AS avg_step_hrs
FROM trace_steps JOIN case_matrix USING (number)
WHERE is_handoff = 1
GROUP BY ALL
