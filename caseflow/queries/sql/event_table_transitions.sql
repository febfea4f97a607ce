-- The directly-follows graph of the events table.
WITH pairs AS (
    SELECT event_type AS activity, lead(event_type) OVER trace AS next_activity,
           date_diff('microsecond', ts, lead(ts) OVER trace) / 3.6e9 AS gap
    FROM events
    WHERE user_id IS NOT NULL
    WINDOW trace AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id, event_type NULLS LAST)
)
SELECT activity, next_activity, count(*) AS frequency, avg(gap) AS avg_duration_hrs
FROM pairs
WHERE activity IS NOT NULL AND next_activity IS NOT NULL
GROUP BY ALL
