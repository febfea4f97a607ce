-- The open tickets of the merged log.
-- uses: open_cases with merged_log as raw_log
SELECT * FROM open_cases_of_merged_log
