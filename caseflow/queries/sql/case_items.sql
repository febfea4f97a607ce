-- Each ticket as labelled items.
-- uses: feature_store, mined_tickets
SELECT number,
       'Cat: ' || if(category IN (SELECT category FROM mined_tickets GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8),
                     category, 'Other') AS category_item,
       'Priority: ' || priority AS priority_item,
       CASE WHEN total_handoffs <= 1 THEN 'Handoffs: 0-1' WHEN total_handoffs <= 3 THEN 'Handoffs: 2-3'
            WHEN total_handoffs <= 100 THEN 'Handoffs: 4+' ELSE 'nan' END AS handoffs_item,
       CASE WHEN total_wait_hours <= 2 THEN 'Wait: Low (<2h)' WHEN total_wait_hours <= 24 THEN 'Wait: Med (2-24h)'
            WHEN total_wait_hours <= 10000 THEN 'Wait: High (>24h)' ELSE 'nan' END AS wait_item,
       if(is_ping_pong = 1, 'PingPong: Yes', 'PingPong: No') AS ping_pong_item,
       if(is_breached = 1, 'Outcome: SLA Breached', 'Outcome: SLA Met') AS outcome
FROM feature_store
