-- The case matrix with each ticket's side.
-- uses: case_matrix, temporal_split
SELECT c.*, split FROM case_matrix c JOIN temporal_split USING (number)
