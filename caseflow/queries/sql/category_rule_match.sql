-- The rule that explains each category.
-- uses: case_matrix, mined_rules
WITH categories AS (
    SELECT category, count(*) AS tickets,
           (SELECT min(rule_order) FROM mined_rules WHERE contains(antecedent, category)) AS rule_order,
           (SELECT min(rule_order) FROM mined_rules WHERE first_item = 'Cat: ' || category) AS exact_rule_order
    FROM case_matrix
    GROUP BY category
)
SELECT category, categories.tickets, rule_order, antecedent, confidence, lift, exact_rule_order
FROM categories LEFT JOIN mined_rules USING (rule_order)
