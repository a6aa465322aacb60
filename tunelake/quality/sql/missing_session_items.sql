SELECT sessionId, (item + 1)::INT AS first_missing, (next_item - 1)::INT AS last_missing,
       next_item - item - 1 AS missing_items
FROM (
    SELECT sessionId, itemInSession::BIGINT AS item,
           lead(item) OVER (PARTITION BY sessionId ORDER BY item) AS next_item
    FROM page_view_events
    WHERE sessionId IS NOT NULL
)
WHERE next_item - item > 1
