-- One row per ticket. arg_min and arg_max skip null values.
-- uses: ticket_updates
WITH firsts AS (SELECT number, arg_min(COLUMNS(* EXCLUDE (number)), step) FROM ticket_updates GROUP BY number),
lasts AS (
    SELECT number,
           coalesce(regexp_full_match(lower(arg_max(made_sla, step)), '[\s\pZ]*true[\s\pZ]*'), false) AS met,
           coalesce(arg_max(resolved_at, step), arg_max(closed_at, step)) AS ended_at,
           arg_max(assignment_group, step) AS last_group
    FROM ticket_updates
    GROUP BY number
)
SELECT number, opened_at,
       hour(opened_at)::INT AS open_hour,
       (isodow(opened_at) - 1)::INT AS open_dayofweek,
       coalesce(category, 'Unknown') AS category,
       coalesce(subcategory, 'Unknown') AS subcategory,
       coalesce(contact_type, 'Unknown') AS contact_type,
       coalesce(location, 'Unknown') AS location,
       coalesce(impact, 'Unknown') AS impact,
       coalesce(urgency, 'Unknown') AS urgency,
       coalesce(priority, 'Unknown') AS priority,
       coalesce(caller_id, 'Unknown') AS caller_id,
       has_cmdb_ci, has_problem_id, has_rfc, has_vendor, has_caused_by,
       met AS made_sla,
       (NOT met)::INT AS is_breached,
       if(ended_at < opened_at, 0, date_diff('minute', opened_at, ended_at)) / 60 AS resolution_time_hrs,
       coalesce(last_group, 'Unknown') AS final_resolving_group
FROM firsts JOIN lasts USING (number)
