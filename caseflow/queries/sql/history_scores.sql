-- Test tickets scored from training rates.
-- uses: split_cases, top_resolving_groups
WITH train AS (SELECT * FROM split_cases WHERE split = 'train'),
rates AS (SELECT category, priority, sum(is_breached) / count(*) AS rate FROM train GROUP BY ALL),
usual AS (
    SELECT category, final_resolving_group AS usual_group
    FROM train SEMI JOIN top_resolving_groups USING (final_resolving_group)
    GROUP BY category, final_resolving_group
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, final_resolving_group) = 1
), scored AS (
    SELECT *, coalesce(rate, (SELECT sum(is_breached) / count(*) FROM train)) AS predicted_breach_risk
    FROM split_cases LEFT JOIN rates USING (category, priority) LEFT JOIN usual USING (category)
    WHERE split = 'test' AND EXISTS (FROM train)
)
SELECT number, category, priority, is_breached, final_resolving_group, predicted_breach_risk,
       (predicted_breach_risk >= 0.5)::INT AS predicted_breach_flag,
       coalesce(usual_group, (SELECT final_resolving_group FROM top_resolving_groups WHERE group_rank = 1))
           AS recommended_group
FROM scored
