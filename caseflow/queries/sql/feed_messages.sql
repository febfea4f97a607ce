-- The distinct feed messages in the shape of a raw log, keyed by message.
SELECT DISTINCT feed_id AS line_no, * EXCLUDE (feed_id, delivered_at, line_no) FROM incident_feed
