-- The raw log with null for every missing-value marker.
-- uses: raw_log
SELECT line_no,
       CASE WHEN COLUMNS(* EXCLUDE (line_no)) NOT IN (
           '', '?', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN COLUMNS(* EXCLUDE (line_no)) END
FROM raw_log
