-- Open tickets waiting for over 24 hours.
-- uses: clean_log, trace_steps, case_matrix
WITH final_run AS (
    FROM trace_steps
    WHERE sys_updated_at IS NOT NULL AND incident_state IS NOT NULL
    QUALIFY min(is_waiting) OVER (PARTITION BY number ORDER BY step DESC) = 1
)
SELECT number, arg_max(incident_state, step) AS incident_state, final_resolving_group AS assignment_group,
       category, priority, min(sys_updated_at) AS waiting_since,
       date_diff('minute', waiting_since, (SELECT max(sys_updated_at) FROM clean_log)) / 60 AS waiting_hours
FROM final_run JOIN case_matrix USING (number)
ANTI JOIN (SELECT number FROM clean_log WHERE resolved_at IS NOT NULL OR closed_at IS NOT NULL) USING (number)
GROUP BY number, final_resolving_group, category, priority
HAVING waiting_since + INTERVAL 24 HOURS < (SELECT max(sys_updated_at) FROM clean_log)
