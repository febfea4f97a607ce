-- Ten entries across the tiers.
-- uses: history_queue
WITH taken AS (
    FROM history_queue
    QUALIFY row_number() OVER (PARTITION BY risk_tier ORDER BY queue_position) <= if(risk_tier = 'HIGH RISK', 4, 3)
)
SELECT row_number() OVER (ORDER BY list_position(['HIGH RISK', 'MEDIUM', 'LOW RISK'], risk_tier), queue_position)::INT
           AS sample_position,
       ticket_id, breach_risk, risk_tier,
       left(recommended_action, 36) AS action_text, left(explainable_reason, 50) AS reason_text
FROM taken
