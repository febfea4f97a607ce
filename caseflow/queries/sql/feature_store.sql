-- Intake attributes, outcomes and process measures per ticket.
-- uses: case_matrix, process_features
SELECT * FROM case_matrix JOIN process_features USING (number)
