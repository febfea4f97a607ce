-- Each ticket's five items and ten pairs of items.
-- uses: case_items
WITH items AS (
    SELECT number, outcome, ping_pong_item,
           unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['category', 'priority', 'handoffs', 'wait', 'ping_pong']) AS kind,
           unnest([category_item, priority_item, handoffs_item, wait_item, ping_pong_item]) AS item
    FROM case_items
)
SELECT a.number, a.outcome, a.ping_pong_item,
       [(a.place < b.place)::INT, a.place, b.place] AS set_order,
       if(a.place < b.place, a.kind || '+' || b.kind, a.kind) AS item_columns,
       a.item AS first_item,
       if(a.place < b.place, b.item, '') AS second_item
FROM items a JOIN items b ON a.number = b.number AND a.place <= b.place
