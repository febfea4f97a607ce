-- The raw log that the other statements analyse. Some of them put another in its place.
SELECT * FROM incident_log
