-- Rules mined on the training side, measured on the test side.
-- uses: temporal_split, case_matrix
-- uses: mined_rules with training_tickets as mined_tickets
-- uses: breach_evidence with training_tickets as mined_tickets
WITH test AS (SELECT number, is_breached FROM temporal_split JOIN case_matrix USING (number) WHERE split = 'test')
SELECT rule_order, antecedent, confidence AS train_confidence, lift AS train_lift,
       count(hit) AS test_tickets, count(*) FILTER (hit) AS test_breached, avg(hit::INT) AS test_confidence,
       test_confidence / (SELECT nullif(avg(is_breached), 0) FROM test) AS test_lift
FROM mined_rules_of_training_tickets
LEFT JOIN (FROM breach_evidence_of_training_tickets SEMI JOIN test USING (number))
    USING (item_columns, first_item, second_item)
GROUP BY rule_order, antecedent, confidence, lift
