-- The tickets that rules are learned from.
-- uses: feature_store
SELECT * FROM feature_store
