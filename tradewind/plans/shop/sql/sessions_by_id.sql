-- Each browsing session as the client named it.
SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (action = 'add_to_cart') AS cart_adds, count(DISTINCT product_id) AS product_count,
       list(product_id ORDER BY event_ts, event_id)[1] AS entry_product,
       list(action ORDER BY event_ts, event_id)[-1] AS exit_action
FROM (SELECT DISTINCT * FROM behavior_events) WHERE session_id IS NOT NULL GROUP BY user_id, session_id
