-- Tickets beyond the 0.97 quantile of resolution time.
-- uses: case_matrix
WITH sorted AS (
    SELECT list(resolution_time_hrs ORDER BY resolution_time_hrs) AS hours, 97 * (count(*) - 1) AS hundredths
    FROM case_matrix
    WHERE resolution_time_hrs IS NOT NULL
), cut AS (
    SELECT hours[hundredths // 100 + 1] AS below,
           below + (coalesce(hours[hundredths // 100 + 2], below) - below) * (hundredths % 100 / 100) AS cutoff
    FROM sorted
)
SELECT number, category, priority, final_resolving_group, is_breached, resolution_time_hrs,
       (SELECT cutoff FROM cut) AS cutoff_hrs
FROM case_matrix
WHERE resolution_time_hrs > (SELECT cutoff FROM cut)
