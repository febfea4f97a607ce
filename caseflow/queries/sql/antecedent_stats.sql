-- Breach statistics of every antecedent.
-- uses: case_matrix, ticket_antecedents
SELECT item_columns, first_item, second_item, count(*) AS tickets,
       count(*) FILTER (outcome = 'Outcome: SLA Breached') AS breached,
       tickets / (SELECT count(*) FROM case_matrix) AS antecedent_support,
       breached / (SELECT count(*) FROM case_matrix) AS support,
       breached / tickets AS confidence,
       coalesce(confidence / (SELECT nullif(avg(is_breached), 0) FROM case_matrix), 0) AS lift
FROM ticket_antecedents
GROUP BY item_columns, first_item, second_item
