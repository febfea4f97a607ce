-- The merged log in the shape of a raw log.
-- uses: merge_log_feed
SELECT * EXCLUDE (change_type, feed_id) FROM merge_log_feed
