-- Met and breached tickets.
-- uses: case_matrix
SELECT is_breached, if(is_breached = 1, 'Breached SLA', 'Met SLA') AS outcome, count(*) AS tickets,
       count(*) / (SELECT count(*) FROM case_matrix) AS share
FROM case_matrix
GROUP BY is_breached
