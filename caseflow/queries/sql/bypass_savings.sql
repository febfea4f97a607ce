-- Hops and hours before each ticket reached its resolving group.
-- uses: trace_steps, case_matrix
WITH arrivals AS (
    SELECT number, final_resolving_group, is_breached, min(step) AS arrival
    FROM trace_steps JOIN case_matrix USING (number)
    WHERE assignment_group = final_resolving_group
    GROUP BY ALL
), detours AS (
    SELECT number, final_resolving_group, is_breached, arrival,
           coalesce(sum(is_handoff) FILTER (step < arrival), 0) AS hops,
           coalesce(sum(step_duration_hrs) FILTER (step < arrival), 0) AS spent
    FROM arrivals JOIN trace_steps USING (number)
    GROUP BY ALL
)
SELECT final_resolving_group, count(*) AS tickets, count(*) FILTER (arrival = 1) AS direct_tickets,
       sum(hops)::BIGINT AS avoidable_hops, sum(spent) AS avoidable_hours,
       avg(is_breached) FILTER (arrival = 1) AS direct_breach_rate,
       avg(is_breached) FILTER (arrival > 1) AS indirect_breach_rate
FROM detours
GROUP BY ALL
