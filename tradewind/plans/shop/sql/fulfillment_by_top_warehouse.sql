-- Delivered against placed orders, over the windows that each warehouse led.
WITH totals AS (
    SELECT top_warehouse, sum(orders_placed)::BIGINT AS orders_placed,
           sum(orders_delivered)::BIGINT AS orders_delivered
    FROM {{inventory_windows}} GROUP BY top_warehouse
)
SELECT *, 100 * orders_delivered / nullif(orders_placed, 0) AS fulfillment_rate,
       (row_number() OVER (ORDER BY fulfillment_rate DESC NULLS LAST, top_warehouse))::INTEGER AS rank_no
FROM totals
