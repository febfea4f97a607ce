-- The directly-follows graph of states.
-- uses: trace_steps
SELECT incident_state, next_state, count(*) AS frequency,
       sum(round(step_duration_hrs * 60)) / (60 * count(step_duration_hrs)) AS avg_duration_hrs
FROM trace_steps
WHERE incident_state IS NOT NULL AND next_state IS NOT NULL
GROUP BY ALL
