-- The dispatcher queue of the baseline's scores.
-- uses: history_scores, category_rule_match, root_cause_rules
WITH entries AS (
    SELECT number AS ticket_id, category, priority, predicted_breach_risk, recommended_group,
           printf('%.1f%%', round_even(round(predicted_breach_risk * 1000, 9), 0) / 10) AS breach_risk,
           CASE WHEN predicted_breach_risk >= 0.7::DOUBLE THEN 'HIGH RISK'
                WHEN predicted_breach_risk >= 0.4::DOUBLE THEN 'MEDIUM' ELSE 'LOW RISK' END AS risk_tier,
           CASE risk_tier
               WHEN 'HIGH RISK' THEN 'URGENT: Bypass L1 -> Dispatch direct to ' || recommended_group
               WHEN 'MEDIUM' THEN 'MONITOR: Route to ' || recommended_group || ' with 24h milestone alert'
               ELSE 'STANDARD: Route to ' || recommended_group || ' (Fast-track)'
           END AS recommended_action,
           CASE
               WHEN antecedent IS NOT NULL
                   THEN printf('Matches Rule: {%s} (Historical Confidence: %.0f%%)',
                               antecedent, round_even(round(confidence * 100, 9), 0))
               WHEN risk_tier = 'HIGH RISK' AND EXISTS (FROM root_cause_rules)
                   THEN printf('High risk pattern: %s with %s priority.', category, priority)
               ELSE 'Standard ticket characteristics.'
           END AS explainable_reason
    FROM history_scores JOIN category_rule_match USING (category)
)
SELECT *, row_number() OVER (ORDER BY risk_tier, ticket_id) AS queue_position FROM entries
