-- Bounces between groups.
-- uses: trace_steps, case_matrix
SELECT back.assignment_group AS home_group, coalesce(away.assignment_group, 'Unknown') AS via_group,
       count(*) AS bounces, count(DISTINCT c.number) AS tickets,
       count(DISTINCT c.number) FILTER (is_breached = 1) AS breached_tickets,
       coalesce(sum(away.step_duration_hrs), 0) AS hours_away
FROM trace_steps back
JOIN trace_steps away ON away.number = back.number AND away.step = back.step - 1
JOIN case_matrix c ON c.number = back.number
WHERE back.is_ping_pong_step = 1
GROUP BY ALL
