-- Precision, recall and F1 per outcome and on average.
-- uses: history_scores
WITH classes AS (
    SELECT report_row,
           coalesce((SELECT avg((is_breached = class)::INT) FROM history_scores WHERE predicted_breach_flag = class), 0)
               AS precision_score,
           coalesce((SELECT avg((predicted_breach_flag = class)::INT) FROM history_scores WHERE is_breached = class), 0)
               AS recall_score,
           (SELECT count(*) FROM history_scores WHERE is_breached = class) AS support
    FROM (VALUES ('Met SLA', 0), ('Breached SLA', 1)) outcomes(report_row, class)
), scores AS (
    SELECT report_row, precision_score, recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           support
    FROM classes
), report AS (
    FROM scores
    UNION ALL
    SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM scores
    UNION ALL
    SELECT 'weighted avg', coalesce(sum(COLUMNS('_score') * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
    FROM scores
)
SELECT *, (SELECT coalesce(avg((is_breached = predicted_breach_flag)::INT), 0) FROM history_scores) AS accuracy
FROM report
