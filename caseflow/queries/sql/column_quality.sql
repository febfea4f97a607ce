-- Missing, unreadable and usable cells per column.
-- uses: given_cells, clean_log
WITH given AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (line_no))) FROM given_cells SEMI JOIN clean_log USING (line_no))
    ON COLUMNS(*) INTO NAME column_name VALUE given_count
), usable AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_log) ON COLUMNS(*) INTO NAME column_name VALUE usable_cells
), counted AS (
    SELECT *, (SELECT count(*) FROM clean_log) AS kept FROM given JOIN usable USING (column_name)
)
SELECT column_name,
       kept - given_count AS missing_cells,
       given_count - usable_cells AS unparsable_cells,
       usable_cells,
       missing_cells / nullif(kept, 0) AS missing_share,
       missing_cells * 100 > kept * 98 AS is_sparse
FROM counted
