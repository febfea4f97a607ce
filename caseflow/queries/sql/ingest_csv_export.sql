-- Every CSV record with its status and fields.
WITH records AS (
    SELECT line_id, file_name, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS record
    FROM export_lines
), pieces AS (
    SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw_fields
    FROM records
    WHERE record <> '' AND record <>
        'number,incident_state,assignment_group,assigned_to,sys_updated_at,opened_at,resolved_at,closed_at,'
        || 'category,subcategory,contact_type,location,impact,urgency,priority,caller_id,'
        || 'cmdb_ci,problem_id,rfc,vendor,caused_by,made_sla'
), checked AS (
    SELECT line_id, file_name,
           CASE WHEN array_to_string(raw_fields, ',') <> record THEN 'bad_quotes'
                WHEN len(raw_fields) > 22 THEN 'too_many_fields' ELSE 'ok' END AS status,
           if(status = 'ok', [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw_fields], NULL)
               AS fields
    FROM pieces
)
SELECT line_id, file_name, status,
       fields[1] AS number, fields[2] AS incident_state, fields[3] AS assignment_group,
       fields[4] AS assigned_to, fields[5] AS sys_updated_at, fields[6] AS opened_at,
       fields[7] AS resolved_at, fields[8] AS closed_at, fields[9] AS category,
       fields[10] AS subcategory, fields[11] AS contact_type, fields[12] AS location,
       fields[13] AS impact, fields[14] AS urgency, fields[15] AS priority,
       fields[16] AS caller_id, fields[17] AS cmdb_ci, fields[18] AS problem_id,
       fields[19] AS rfc, fields[20] AS vendor, fields[21] AS caused_by,
       fields[22] AS made_sla
FROM checked
