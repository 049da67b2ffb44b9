-- The stock report of every ten-second window of arrival.
WITH items AS (
    SELECT window_start, unnest(['status', 'product', 'category', 'warehouse']) AS dimension,
           unnest([status, product_id, category, warehouse_id]) AS item, quantity
    FROM {{consumer_verdicts}} WHERE inventory
),
entries AS (
    SELECT window_start, dimension, item, count(*) AS n, sum(quantity) AS units,
           row_number() OVER (PARTITION BY window_start, dimension ORDER BY sum(quantity) DESC, item) AS place
    FROM items GROUP BY window_start, dimension, item
)
SELECT window_start, (sum(n) FILTER (dimension = 'status'))::BIGINT AS order_events,
       string_agg(item || '=' || n, '  ' ORDER BY n DESC, item) FILTER (dimension = 'status') AS statuses,
       coalesce(sum(units) FILTER (dimension = 'status' AND item = 'placed'), 0)::BIGINT AS units_ordered,
       coalesce(sum(units) FILTER (dimension = 'status' AND item = 'delivered'), 0)::BIGINT AS units_delivered,
       coalesce(sum(units) FILTER (dimension = 'status' AND item = 'cancelled'), 0)::BIGINT AS units_cancelled,
       CASE WHEN units_ordered > 0 THEN 100 * units_delivered / units_ordered END AS fulfillment_rate,
       string_agg(item || '=' || units || 'units', '  ' ORDER BY place) FILTER (dimension = 'product' AND place <= 5)
           AS top_products,
       string_agg(item || '=' || units || 'units', '  ' ORDER BY place) FILTER (dimension = 'category' AND place <= 3)
           AS top_categories,
       string_agg(item || '=' || n, '  ' ORDER BY n DESC, item) FILTER (dimension = 'warehouse') AS warehouses
FROM entries GROUP BY window_start
