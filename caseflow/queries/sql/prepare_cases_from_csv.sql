-- The case matrix of the CSV exports, with trace lengths.
-- uses: case_matrix with imported_log as raw_log, clean_log with imported_log as raw_log
SELECT *
FROM case_matrix_of_imported_log
JOIN (SELECT number, count(*) AS trace_rows FROM clean_log_of_imported_log GROUP BY number) USING (number)
