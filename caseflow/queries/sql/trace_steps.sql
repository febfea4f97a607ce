-- Every ticket update with its neighbours.
-- uses: event_traces
SELECT line_no, number, step, sys_updated_at, incident_state, assignment_group,
       lead(incident_state) OVER ticket AS next_state,
       lead(assignment_group) OVER ticket AS next_group,
       date_diff('minute', sys_updated_at, lead(sys_updated_at) OVER ticket) / 60 AS step_duration_hrs,
       if(incident_state IN ('Awaiting User Info', 'Awaiting Vendor', 'Awaiting Problem', 'Awaiting Evidence'), 1, 0)
           AS is_waiting,
       if(next_group IS NOT NULL AND assignment_group IS DISTINCT FROM next_group, 1, 0) AS is_handoff,
       if(assignment_group = lag(assignment_group, 2) OVER ticket
          AND assignment_group IS DISTINCT FROM lag(assignment_group) OVER ticket, 1, 0) AS is_ping_pong_step
FROM event_traces
WHERE number IS NOT NULL
WINDOW ticket AS (PARTITION BY number ORDER BY step)
