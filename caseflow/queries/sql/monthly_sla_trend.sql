-- Outcomes by opening month and priority.
-- uses: feature_store
SELECT coalesce(strftime(opened_at, '%Y-%m'), 'Unknown') AS open_month, priority, count(*) AS tickets,
       avg(is_breached) AS breach_rate, avg(is_ping_pong) AS ping_pong_share, avg(total_handoffs) AS avg_handoffs,
       avg(total_wait_hours) AS avg_wait_hours, median(resolution_time_hrs) AS median_resolution_hrs
FROM feature_store
GROUP BY ALL
