-- A ticket's antecedents that say nothing of ping-pong, and whether it had any.
-- uses: ticket_antecedents
SELECT *, 'PingPong: Yes' AS consequent, ping_pong_item = consequent AS hit
FROM ticket_antecedents
WHERE NOT contains(item_columns, 'ping_pong')
