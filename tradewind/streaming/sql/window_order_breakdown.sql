-- The ranked items of four dimensions of orders in every ten-second window.
WITH items AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start,
           unnest(['status', 'product', 'category', 'warehouse']) AS dimension,
           unnest([status, product_id, category, warehouse_id]) AS item, quantity
    FROM order_events WHERE status || quantity || product_id || category || warehouse_id IS NOT NULL
)
SELECT window_start, dimension, item, count(*) AS event_count, sum(quantity)::BIGINT AS units,
       (row_number() OVER (PARTITION BY window_start, dimension
                           ORDER BY if(dimension IN ('product', 'category'), units, event_count) DESC, item))::INTEGER
           AS rank_no
FROM items GROUP BY window_start, dimension, item
