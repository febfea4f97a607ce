-- Correct recommendations among tickets of the top groups.
-- uses: history_scores, top_resolving_groups
SELECT (SELECT count(*)::INT FROM top_resolving_groups) AS top_groups,
       (SELECT count(*) FROM history_scores) AS scored_tickets,
       count(*) AS evaluated_tickets,
       count(*) FILTER (recommended_group = final_resolving_group) AS correct_tickets,
       correct_tickets / nullif(evaluated_tickets, 0) AS accuracy
FROM history_scores SEMI JOIN top_resolving_groups USING (final_resolving_group)
