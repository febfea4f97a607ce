-- The log with the newest message for each line of the feed.
SELECT line_no, if(line_no IN (SELECT line_no FROM incident_log), 'replaced', 'inserted') AS change_type, feed_id,
       * EXCLUDE (line_no, feed_id, delivered_at)
FROM incident_feed
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY feed_id DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS change_type FROM incident_log ANTI JOIN incident_feed USING (line_no)
