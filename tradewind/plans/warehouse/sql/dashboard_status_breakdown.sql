-- Placed, delivered and cancelled orders of all exported windows.
WITH totals AS (
    SELECT unnest(['placed', 'delivered', 'cancelled']) AS status,
           unnest([sum(orders_placed), sum(orders_delivered), sum(orders_cancelled)]) AS orders
    FROM {{raw_analytics}}
)
SELECT status, coalesce(orders, 0)::BIGINT AS order_count,
       100 * order_count / nullif(sum(orders) OVER (), 0) AS share_pct
FROM totals
