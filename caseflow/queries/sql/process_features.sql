-- How each ticket was handled. Hours are summed as whole minutes.
-- uses: trace_steps
SELECT number,
       count(incident_state) AS total_events,
       count(DISTINCT assignment_group) AS unique_groups,
       sum(is_handoff)::BIGINT AS total_handoffs,
       sum(is_ping_pong_step)::BIGINT AS ping_pong_count,
       coalesce(sum(round(step_duration_hrs * 60)) FILTER (is_waiting = 1), 0) / 60 AS total_wait_hours,
       coalesce(sum(round(step_duration_hrs * 60)) FILTER (incident_state = 'Active'), 0) / 60 AS total_active_hours,
       max(is_ping_pong_step) AS is_ping_pong
FROM trace_steps
GROUP BY number
