-- ROC AUC from the mid-ranks of the breached tickets.
-- uses: history_scores
WITH ranked AS (
    SELECT is_breached,
           rank() OVER (ORDER BY predicted_breach_risk)
               + (count(*) OVER (PARTITION BY predicted_breach_risk) - 1) / 2 AS mid_rank
    FROM history_scores
)
SELECT count(*) FILTER (is_breached = 1) AS breached, count(*) FILTER (is_breached = 0) AS met,
       (sum(mid_rank * is_breached) - breached * (breached + 1) / 2) / nullif(breached * met, 0) AS roc_auc
FROM ranked
