-- Values in new tickets that training never saw.
-- uses: intake_dictionary
WITH submitted AS (
    SELECT field_name, coalesce(given, '') AS field_value, received_at
    FROM new_tickets
    UNPIVOT INCLUDE NULLS
        (given FOR field_name IN (category, subcategory, contact_type, location, impact, urgency, priority))
)
SELECT field_name, field_value, count(*) AS submissions, count(*) / (SELECT count(*) FROM new_tickets) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM submitted ANTI JOIN intake_dictionary USING (field_name, field_value)
GROUP BY field_name, field_value
