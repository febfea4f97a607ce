-- The page of the queue for each saved view.
-- uses: history_queue
WITH asked AS (
    SELECT view_id, coalesce(nullif(upper(tier), ''), 'ALL') AS tier, lower(coalesce(search_text, '')) AS wanted,
           coalesce(page_offset, 0)::BIGINT AS page_start, page_start + coalesce(page_limit, 50) AS page_end
    FROM queue_views
), matches AS (
    SELECT view_id, q.*,
           row_number() OVER (PARTITION BY view_id ORDER BY if(tier = 'ALL', 0, queue_position), ticket_id DESC)
               AS place
    FROM asked JOIN history_queue q ON tier IN ('ALL', risk_tier)
    WHERE contains(lower(ticket_id), wanted) OR contains(lower(category), wanted)
       OR contains(lower(recommended_action), wanted)
), totals AS (
    SELECT *, (SELECT count(*) FROM matches WHERE matches.view_id = asked.view_id) AS total_matches FROM asked
)
SELECT totals.view_id, coalesce(place, 0) AS match_position, total_matches, page_end < total_matches AS has_more,
       ticket_id, category, priority, breach_risk, risk_tier, recommended_action, explainable_reason
FROM totals LEFT JOIN matches ON matches.view_id = totals.view_id AND place > page_start AND place <= page_end
