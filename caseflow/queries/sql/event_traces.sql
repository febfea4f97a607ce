-- Every update with its step in its ticket.
-- uses: clean_log
SELECT line_no, number,
       CASE WHEN number IS NOT NULL
            THEN row_number() OVER (PARTITION BY number ORDER BY sys_updated_at NULLS LAST, line_no) END AS step,
       sys_updated_at, incident_state, assignment_group, assigned_to
FROM clean_log
