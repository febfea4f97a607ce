-- The stream must end with the batch result.
-- uses: process_features
SELECT * FROM process_features
