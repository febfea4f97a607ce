-- Rework and waiting over all tickets.
-- uses: process_features
SELECT count(*) AS tickets,
       coalesce(sum(total_events), 0)::BIGINT AS total_events,
       coalesce(sum(total_handoffs), 0)::BIGINT AS total_handoffs,
       count(*) FILTER (is_ping_pong = 1) AS ping_pong_tickets,
       avg(is_ping_pong) AS ping_pong_share,
       avg(total_wait_hours) AS avg_wait_hours,
       avg(total_active_hours) AS avg_active_hours
FROM process_features
