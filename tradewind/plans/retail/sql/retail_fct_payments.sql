-- The payment fact.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM retail_payments
