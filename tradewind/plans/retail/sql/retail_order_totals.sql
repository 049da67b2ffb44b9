-- What was due and what was paid for each order.
WITH items AS (
    SELECT order_id, count(*) AS n,
           sum(coalesce(price, 0)::DECIMAL(26, 2) + coalesce(freight_value, 0)::DECIMAL(26, 2)) AS due
    FROM retail_order_items GROUP BY order_id
),
payments AS (
    SELECT order_id, count(*) AS n, sum(payment_value::DECIMAL(26, 2)) AS paid
    FROM (SELECT DISTINCT * FROM retail_payments) GROUP BY order_id
)
SELECT order_id, customer_id, order_purchase_timestamp, coalesce(items.n, 0) AS item_count,
       coalesce(payments.n, 0) AS payment_count, coalesce(due, 0)::DOUBLE AS amount_due,
       coalesce(paid, 0)::DOUBLE AS amount_paid, (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS balance
FROM retail_orders LEFT JOIN items USING (order_id) LEFT JOIN payments USING (order_id)
