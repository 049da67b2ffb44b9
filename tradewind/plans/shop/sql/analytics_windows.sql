-- Traffic and revenue of every ten-second window with an event.
WITH browsing AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, coalesce(action, 'unknown') AS action,
           coalesce(product_id, 'unknown') AS product, coalesce(category, 'unknown') AS category
    FROM behavior_events
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, action) AS of_action,
           count(*) OVER (PARTITION BY window_start, product) AS of_product,
           count(*) OVER (PARTITION BY window_start, category) AS of_category
    FROM browsing
),
traffic AS (
    SELECT window_start, count(*) AS events, first(action ORDER BY of_action DESC, action) AS action,
           first(product ORDER BY of_product DESC, product) AS product,
           first(category ORDER BY of_category DESC, category) AS category
    FROM weighed GROUP BY window_start
),
sales AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, count(*) AS events,
           coalesce(sum(round(order_total * 100)::HUGEINT), 0) AS cents,
           count(*) FILTER (status = 'placed') AS placed, count(*) FILTER (status = 'delivered') AS delivered,
           count(*) FILTER (status = 'cancelled') AS cancelled
    FROM order_events GROUP BY window_start
)
SELECT window_start, coalesce(traffic.events, 0) AS behavior_events, coalesce(action, 'none') AS top_action,
       coalesce(product, 'none') AS top_product, coalesce(category, 'none') AS top_category,
       coalesce(sales.events, 0) AS order_events,
       coalesce(round_even(cents / sales.events, 0) / 100, 0) AS avg_order_value,
       coalesce(cents / 100, 0) AS total_revenue, coalesce(placed, 0) AS orders_placed,
       coalesce(delivered, 0) AS orders_delivered, coalesce(cancelled, 0) AS orders_cancelled
FROM traffic FULL JOIN sales USING (window_start)
