-- Typed rows without corrupt states.
-- uses: given_cells
WITH times AS (
    SELECT line_no,
           try_strptime(regexp_extract(COLUMNS('_at$'), '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$'), '%d/%m/%Y %H:%M')
    FROM given_cells
), in_range AS (
    SELECT line_no, CASE WHEN year(COLUMNS('_at$')) BETWEEN 1678 AND 2261 THEN COLUMNS('_at$') END FROM times
)
SELECT c.* REPLACE (t.sys_updated_at AS sys_updated_at, t.opened_at AS opened_at,
                    t.resolved_at AS resolved_at, t.closed_at AS closed_at),
       (cmdb_ci IS NOT NULL)::INT AS has_cmdb_ci,
       (problem_id IS NOT NULL)::INT AS has_problem_id,
       (rfc IS NOT NULL)::INT AS has_rfc,
       (vendor IS NOT NULL)::INT AS has_vendor,
       (caused_by IS NOT NULL)::INT AS has_caused_by
FROM given_cells c JOIN in_range t USING (line_no)
WHERE incident_state IS DISTINCT FROM '-100'
