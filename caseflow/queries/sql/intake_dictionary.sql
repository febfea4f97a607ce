-- Codes of the values seen in training.
-- uses: split_cases
SELECT field_name, field_value,
       (row_number() OVER (PARTITION BY field_name ORDER BY field_value) - 1)::INT AS code, count(*) AS tickets
FROM split_cases
UNPIVOT (field_value FOR field_name IN (category, subcategory, contact_type, location, impact, urgency, priority))
WHERE split = 'train'
GROUP BY field_name, field_value
