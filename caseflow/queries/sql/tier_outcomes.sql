-- What happened to the tickets of each tier.
-- uses: history_queue, feature_store
SELECT risk_tier, count(*) AS tickets, sum(is_breached)::BIGINT AS breached, avg(is_breached) AS breach_rate,
       avg(predicted_breach_risk) AS avg_predicted_risk,
       sum(is_breached) / nullif(sum(sum(is_breached)) OVER (), 0) AS share_of_breaches,
       avg(total_handoffs) AS avg_handoffs, avg(total_wait_hours) AS avg_wait_hours,
       avg(resolution_time_hrs) AS avg_resolution_hrs
FROM history_queue JOIN feature_store ON ticket_id = number
GROUP BY risk_tier
