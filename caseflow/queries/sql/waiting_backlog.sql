-- Waiting tickets at every midnight, by listing each wait's days.
-- uses: clean_log, trace_steps
WITH spans AS (
    SELECT incident_state, is_waiting, sys_updated_at AS since,
           coalesce(lead(sys_updated_at) OVER (PARTITION BY number ORDER BY step) - INTERVAL 1 MICROSECOND,
                    (SELECT max(sys_updated_at) FROM clean_log)) AS through
    FROM trace_steps
    WHERE sys_updated_at IS NOT NULL AND incident_state IS NOT NULL
), midnights AS (
    SELECT incident_state, since, unnest(generate_series(since::DATE::TIMESTAMP, through, INTERVAL 1 DAY)) AS midnight
    FROM spans
    WHERE is_waiting = 1
)
SELECT midnight::DATE AS backlog_day, incident_state, count(*) AS tickets,
       count(*) FILTER (since + INTERVAL 24 HOURS < midnight) AS idle_tickets
FROM midnights
WHERE midnight >= since
GROUP BY ALL
