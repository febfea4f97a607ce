-- The dashboard's headline figures.
-- uses: history_queue, breach_roc_auc, routing_accuracy, root_cause_rules, process_bottlenecks
SELECT count(*) AS total_queued,
       count(*) FILTER (risk_tier = 'HIGH RISK') AS high_risk_count,
       count(*) FILTER (risk_tier = 'MEDIUM') AS med_risk_count,
       count(*) FILTER (risk_tier = 'LOW RISK') AS low_risk_count,
       (SELECT roc_auc FROM breach_roc_auc) AS model_auc,
       (SELECT accuracy FROM routing_accuracy) AS routing_accuracy,
       (SELECT count(*) FROM root_cause_rules) AS rules_count,
       (SELECT printf('%s -> %s (%.1f hrs)', incident_state, next_state,
                      round_even(round(avg_duration_hrs * 10, 8), 0) / 10)
        FROM process_bottlenecks
        WHERE avg_duration_hrs IS NOT NULL
        ORDER BY avg_duration_hrs DESC, incident_state, next_state
        LIMIT 1) AS top_bottleneck
FROM history_queue
