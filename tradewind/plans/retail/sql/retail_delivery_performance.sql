-- Delivery times and missed promises per customer state and month of purchase.
WITH deliveries AS (
    SELECT coalesce(customer_state, 'unknown') AS customer_state,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 1e6 / 86400 AS took,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM retail_orders LEFT JOIN retail_customers USING (customer_id)
)
SELECT customer_state, purchase_month, count(*) AS order_count, avg(took) AS avg_days, median(took) AS median_days,
       count(*) FILTER (late) AS late_orders
FROM deliveries WHERE took >= 0 GROUP BY customer_state, purchase_month
