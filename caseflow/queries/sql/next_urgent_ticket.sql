-- The first high-risk ticket of the queue.
-- uses: history_queue
SELECT * FROM history_queue WHERE risk_tier = 'HIGH RISK' AND queue_position = 1
