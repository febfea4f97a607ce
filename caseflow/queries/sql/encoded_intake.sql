-- Tickets as numbers.
-- uses: split_cases, intake_dictionary, top_resolving_groups
SELECT number, split, open_hour, open_dayofweek,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'category' AND field_value = category), -1) AS category_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'subcategory' AND field_value = subcategory), -1) AS subcategory_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'contact_type' AND field_value = contact_type), -1) AS contact_type_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'location' AND field_value = location), -1) AS location_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'impact' AND field_value = impact), -1) AS impact_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'urgency' AND field_value = urgency), -1) AS urgency_code,
       coalesce((SELECT code FROM intake_dictionary
                 WHERE field_name = 'priority' AND field_value = priority), -1) AS priority_code,
       has_cmdb_ci, has_problem_id, has_rfc, has_vendor, has_caused_by, is_breached, routing_label
FROM split_cases LEFT JOIN top_resolving_groups USING (final_resolving_group)
