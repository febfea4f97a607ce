-- The older 80% and the newer 20% of tickets.
-- uses: case_matrix
SELECT number, opened_at,
       if(row_number() OVER (ORDER BY opened_at NULLS LAST, number) * 5 <= count(*) OVER () * 4, 'train', 'test')
           AS split
FROM case_matrix
