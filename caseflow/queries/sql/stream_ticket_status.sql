-- Each ticket's latest known values.
-- uses: ticket_updates, case_matrix
SELECT number, arg_max(incident_state, step) AS incident_state, arg_max(assignment_group, step) AS assignment_group,
       arg_max(assigned_to, step) AS assigned_to, max(sys_updated_at) AS last_updated_at, count(*) AS updates,
       is_breached
FROM ticket_updates JOIN case_matrix USING (number)
GROUP BY number, is_breached
