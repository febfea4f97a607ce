-- The distinct paths through the states.
-- uses: trace_steps, case_matrix
WITH changes AS (
    SELECT number, step, incident_state
    FROM trace_steps
    WHERE incident_state IS NOT NULL
    QUALIFY incident_state IS DISTINCT FROM lag(incident_state) OVER (PARTITION BY number ORDER BY step)
), paths AS (
    SELECT number, is_breached, resolution_time_hrs,
           coalesce(string_agg(incident_state, ' > ' ORDER BY step), '') AS variant
    FROM case_matrix LEFT JOIN changes USING (number)
    GROUP BY ALL
)
SELECT variant, row_number() OVER (ORDER BY count(*) DESC, variant) AS variant_rank, count(*) AS tickets,
       count(*) / (SELECT count(*) FROM paths) AS share, avg(is_breached) AS breach_rate,
       avg(resolution_time_hrs) AS avg_resolution_hrs
FROM paths
GROUP BY variant
