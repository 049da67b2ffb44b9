-- Every order with each of its payment rows.
SELECT order_id, customer_id, order_purchase_timestamp, payment_value
FROM retail_orders LEFT JOIN retail_payments USING (order_id)
