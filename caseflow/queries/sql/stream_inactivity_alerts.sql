-- Unfinished updates followed by over 24 hours of silence.
-- uses: clean_log, trace_steps
SELECT line_no, number, incident_state, assignment_group, sys_updated_at + INTERVAL 24 HOURS AS alert_at,
       lead(sys_updated_at) OVER (PARTITION BY number ORDER BY step) AS cleared_at
FROM trace_steps
WHERE sys_updated_at IS NOT NULL
QUALIFY alert_at < coalesce(cleared_at, (SELECT max(sys_updated_at) FROM clean_log))
    AND coalesce(incident_state, '') NOT IN ('Resolved', 'Closed')
