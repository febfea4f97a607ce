-- Each feed message once, cleaned.
-- uses: clean_log with feed_messages as raw_log
SELECT message.*, cleaned.* EXCLUDE (line_no)
FROM (SELECT DISTINCT feed_id, delivered_at, line_no FROM incident_feed) message
JOIN clean_log_of_feed_messages cleaned ON cleaned.line_no = message.feed_id
