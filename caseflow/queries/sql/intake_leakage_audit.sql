-- When each intake field became known.
-- uses: ticket_updates, temporal_split
WITH histories AS (
    SELECT number, field_name, min(step) FILTER (given IS NOT NULL) AS known_from,
           arg_min(given, step) <> arg_max(given, step) AS changed
    FROM ticket_updates
    UNPIVOT INCLUDE NULLS
        (given FOR field_name IN (category, subcategory, contact_type, location, impact, urgency, priority))
    GROUP BY number, field_name
)
SELECT split, field_name, count(*) FILTER (known_from = 1) AS known_at_intake,
       count(*) FILTER (known_from > 1) AS filled_later, count(*) FILTER (known_from IS NULL) AS never_known,
       count(*) FILTER (changed) AS changed_later, filled_later / count(*) AS leak_share
FROM histories JOIN temporal_split USING (number)
GROUP BY split, field_name
