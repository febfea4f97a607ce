-- The readable CSV records in the shape of a raw log.
-- uses: ingest_csv_export
SELECT line_id AS line_no, * EXCLUDE (line_id, file_name, status) FROM ingest_csv_export WHERE status = 'ok'
