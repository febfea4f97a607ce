-- The pick lists that past tickets call for.
-- uses: case_matrix
WITH entries AS (
    SELECT 'categories' AS list_name, '' AS parent_category, category AS entry FROM case_matrix
    UNION SELECT 'subcategories', category, subcategory FROM case_matrix WHERE category <> 'Unknown'
    UNION SELECT 'locations', '', location FROM case_matrix
), keyed AS (
    SELECT *,
           [(lower(regexp_extract(run, '^\D*')), len(regexp_extract(run, '\d+')) > 0,
             len(regexp_extract(run, '[1-9]\d*')), regexp_extract(run, '[1-9]\d*'))
            FOR run IN regexp_extract_all(entry, '\D*\d+|\D+')] AS natural_key
    FROM entries
    WHERE entry <> 'Unknown'
)
SELECT list_name, parent_category,
       row_number() OVER (PARTITION BY list_name, parent_category
                          ORDER BY if(list_name = 'locations', NULL, natural_key), entry)::INT AS entry_position,
       entry
FROM keyed
