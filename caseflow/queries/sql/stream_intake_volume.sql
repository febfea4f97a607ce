-- Submissions per hour and category, with expected breaches.
-- uses: case_matrix
WITH volume AS (
    SELECT date_trunc('hour', received_at) AS hour_start, coalesce(category, 'Unknown') AS category,
           count(*) AS submissions, count(*) FILTER (priority = '1 - Critical') AS critical_submissions
    FROM new_tickets
    GROUP BY 1, 2
)
SELECT volume.*, submissions * coalesce(rate, (SELECT avg(is_breached) FROM case_matrix)) AS expected_breaches
FROM volume LEFT JOIN (SELECT category, avg(is_breached) AS rate FROM case_matrix GROUP BY category) USING (category)
