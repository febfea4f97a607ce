-- The feature store rows of the training side.
-- uses: feature_store, temporal_split
SELECT * FROM feature_store WHERE number IN (SELECT number FROM temporal_split WHERE split = 'train')
