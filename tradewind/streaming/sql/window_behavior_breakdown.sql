-- The ranked items of five dimensions of browsing in every ten-second window.
WITH items AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start,
           unnest(['action', 'device', 'product', 'category', 'country']) AS dimension,
           unnest([action, device, product_id, category, country]) AS item
    FROM behavior_events WHERE action || device || product_id || category || country IS NOT NULL
)
SELECT window_start, dimension,
       (row_number() OVER (PARTITION BY window_start, dimension ORDER BY count(*) DESC, item))::INTEGER AS rank_no,
       item, count(*) AS event_count
FROM items GROUP BY window_start, dimension, item
QUALIFY dimension IN ('action', 'device') OR rank_no <= if(dimension = 'product', 5, 3)
