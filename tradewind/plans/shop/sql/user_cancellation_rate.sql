-- Each user's placed and cancelled orders.
SELECT user_id, count(*) AS placed_orders, count(*) FILTER (cancelled) AS cancelled_orders,
       100 * cancelled_orders / placed_orders AS cancel_pct,
       coalesce(sum(order_total::DECIMAL(26, 2)) FILTER (cancelled), 0)::DOUBLE AS cancelled_value
FROM {{placements}} WHERE user_id IS NOT NULL GROUP BY user_id
