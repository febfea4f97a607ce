-- The feature store rebuilt from the merged log.
-- uses: case_matrix, feature_store with merged_log as raw_log
SELECT *, number NOT IN (SELECT number FROM case_matrix) AS is_new FROM feature_store_of_merged_log
