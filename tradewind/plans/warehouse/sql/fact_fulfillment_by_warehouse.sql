-- Delivered against placed orders, over the inventory fact's windows that each warehouse led.
WITH totals AS (
    SELECT top_warehouse, coalesce(sum(orders_placed), 0)::BIGINT AS orders_placed,
           coalesce(sum(orders_delivered), 0)::BIGINT AS orders_delivered
    FROM {{fct_inventory}} GROUP BY top_warehouse
)
SELECT *, 100 * orders_delivered / nullif(orders_placed, 0) AS fulfillment_rate,
       (row_number() OVER (ORDER BY fulfillment_rate DESC NULLS LAST, top_warehouse NULLS FIRST))::INTEGER AS rank_no
FROM totals
