-- Revenue of delivered orders per month and category.
WITH totals AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, category, count(*) AS item_count,
           count(DISTINCT order_id) AS order_count, coalesce(sum(price::DECIMAL(26, 2)), 0) AS earned,
           coalesce(sum(freight_value::DECIMAL(26, 2)), 0)::DOUBLE AS freight
    FROM {{categorized_items}} JOIN retail_orders USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY purchase_month, category
)
SELECT purchase_month, category, item_count, order_count, earned::DOUBLE AS revenue, freight,
       100 * revenue / nullif(sum(earned) OVER (PARTITION BY purchase_month), 0) AS share_pct
FROM totals
