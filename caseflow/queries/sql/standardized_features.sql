-- The five measures as standard scores.
-- uses: feature_store
WITH filled AS (
    SELECT number,
           coalesce(resolution_time_hrs, 0)::DOUBLE AS z_resolution_time_hrs,
           coalesce(total_events, 0)::DOUBLE AS z_total_events,
           coalesce(total_handoffs, 0)::DOUBLE AS z_total_handoffs,
           coalesce(total_wait_hours, 0)::DOUBLE AS z_total_wait_hours,
           coalesce(ping_pong_count, 0)::DOUBLE AS z_ping_pong_count
    FROM feature_store
)
SELECT number,
       coalesce((COLUMNS('^z_') - avg(COLUMNS('^z_')) OVER ()) / nullif(stddev_pop(COLUMNS('^z_')) OVER (), 0), 0)
FROM filled
