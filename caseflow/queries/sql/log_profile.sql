-- The raw log reconciled with the cleaned one.
-- uses: raw_log, given_cells, clean_log
SELECT count(*) AS raw_rows,
       (SELECT count(DISTINCT number) FROM given_cells) AS raw_tickets,
       count(*) FILTER (incident_state = '-100') AS corrupt_rows,
       (SELECT count(*) FROM clean_log) AS clean_rows,
       (SELECT count(DISTINCT number) FROM clean_log) AS tickets,
       (SELECT count(*) FROM clean_log WHERE number IS NULL) AS rows_without_number,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_log)) AS repeated_updates
FROM raw_log
