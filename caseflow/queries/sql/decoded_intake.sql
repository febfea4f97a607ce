-- Each ticket's text, where training saw it.
-- uses: split_cases
SELECT number, split,
       if(bool_or(split = 'train') OVER (PARTITION BY category), category, NULL) AS category,
       if(bool_or(split = 'train') OVER (PARTITION BY subcategory), subcategory, NULL) AS subcategory,
       if(bool_or(split = 'train') OVER (PARTITION BY contact_type), contact_type, NULL) AS contact_type,
       if(bool_or(split = 'train') OVER (PARTITION BY location), location, NULL) AS location,
       if(bool_or(split = 'train') OVER (PARTITION BY impact), impact, NULL) AS impact,
       if(bool_or(split = 'train') OVER (PARTITION BY urgency), urgency, NULL) AS urgency,
       if(bool_or(split = 'train') OVER (PARTITION BY priority), priority, NULL) AS priority
FROM split_cases
