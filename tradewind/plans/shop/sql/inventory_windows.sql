-- Stock movement of every ten-second window with an order event.
WITH events AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, status, coalesce(quantity, 1) AS units,
           coalesce(warehouse_id, 'unknown') AS warehouse, coalesce(product_id, 'unknown') AS product,
           coalesce(category, 'unknown') AS category
    FROM order_events
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, warehouse) AS of_warehouse,
           sum(units) OVER (PARTITION BY window_start, product) AS of_product,
           sum(units) OVER (PARTITION BY window_start, category) AS of_category
    FROM events
)
SELECT window_start, count(*) AS order_events,
       coalesce(sum(units) FILTER (status = 'placed'), 0)::BIGINT AS units_ordered,
       coalesce(sum(units) FILTER (status = 'delivered'), 0)::BIGINT AS units_delivered,
       coalesce(sum(units) FILTER (status = 'cancelled'), 0)::BIGINT AS units_cancelled,
       CASE WHEN units_ordered > 0 THEN round_even(1000 * units_delivered / units_ordered, 0) / 10 ELSE 0 END
           AS fulfillment_rate,
       first(warehouse ORDER BY of_warehouse DESC, warehouse) AS top_warehouse,
       first(product ORDER BY of_product DESC, product) AS top_product,
       first(category ORDER BY of_category DESC, category) AS top_category,
       count(*) FILTER (status = 'placed') AS orders_placed,
       count(*) FILTER (status = 'delivered') AS orders_delivered,
       count(*) FILTER (status = 'cancelled') AS orders_cancelled
FROM weighed GROUP BY window_start
