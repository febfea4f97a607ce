-- The twelve groups that resolve most training tickets.
-- uses: split_cases
WITH ranked AS (
    SELECT final_resolving_group, count(*) FILTER (split = 'train') AS train_tickets,
           count(*) FILTER (split = 'test') AS test_tickets,
           row_number() OVER (ORDER BY train_tickets DESC, final_resolving_group)::INT AS group_rank
    FROM split_cases
    GROUP BY final_resolving_group
)
SELECT final_resolving_group, group_rank,
       (row_number() OVER (ORDER BY final_resolving_group) - 1)::INT AS routing_label,
       train_tickets, test_tickets
FROM ranked
WHERE group_rank <= 12 AND train_tickets > 0
