-- Delivered orders, buyers and payments per customer state.
WITH orders AS (
    SELECT coalesce(customer_state, 'unknown') AS state, customer_unique_id AS buyer, amount_paid,
           count(*) OVER (PARTITION BY state, buyer) AS of_buyer
    FROM retail_orders LEFT JOIN retail_customers USING (customer_id) JOIN {{retail_order_totals}} USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT state AS customer_state, count(*) AS order_count, count(DISTINCT buyer) AS buyer_count,
       count(DISTINCT buyer) FILTER (of_buyer >= 2) AS repeat_buyers,
       sum(amount_paid::DECIMAL(26, 2))::DOUBLE AS revenue, revenue / order_count AS avg_order_value
FROM orders GROUP BY state
