-- The rules that meet all thresholds, with the items they test.
-- uses: breach_evidence, mined_tickets
WITH counted AS (
    SELECT set_order, item_columns, first_item, second_item, consequent,
           count(*) AS tickets, count(*) FILTER (hit) AS frequency,
           sum(count(*)) OVER (PARTITION BY item_columns) AS all_tickets,
           sum(count(*) FILTER (hit)) OVER (PARTITION BY item_columns) AS all_hits
    FROM breach_evidence SEMI JOIN mined_tickets USING (number)
    GROUP BY set_order, item_columns, first_item, second_item, consequent
), strong AS (
    SELECT *, concat_ws(' AND ', first_item, nullif(second_item, '')) AS antecedent,
           round_even(10000 * frequency / all_tickets, 0) / 10000 AS support,
           round_even(10000 * frequency / tickets, 0) / 10000 AS confidence,
           round_even(100 * frequency * all_tickets / (tickets * all_hits), 0) / 100 AS lift
    FROM counted
    WHERE tickets >= 50 AND 100 * frequency >= 60 * tickets AND 100 * frequency >= all_tickets
      AND 100 * frequency * all_tickets > 125 * tickets * all_hits
)
SELECT row_number() OVER (ORDER BY confidence DESC, lift DESC, set_order, first_item, second_item)::INT AS rule_order, *
FROM strong
