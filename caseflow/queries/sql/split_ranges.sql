-- Size, dates and breach rate of each side.
-- uses: split_cases
SELECT split, count(*) AS tickets, count(*) - count(opened_at) AS undated_tickets,
       min(opened_at)::DATE AS first_day, max(opened_at)::DATE AS last_day, avg(is_breached) AS breach_rate
FROM split_cases
GROUP BY split
