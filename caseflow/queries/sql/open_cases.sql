-- The tickets that no update calls resolved or closed.
-- uses: case_matrix, clean_log
FROM case_matrix
ANTI JOIN (SELECT number FROM clean_log WHERE resolved_at IS NOT NULL OR closed_at IS NOT NULL) USING (number)
