-- Each seller's revenue, late handovers and reviews over delivered orders.
WITH sold AS (
    FROM retail_order_items JOIN retail_orders USING (order_id)
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL
),
sales AS (
    SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(price::DECIMAL(26, 2)), 0)::DOUBLE AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items
    FROM sold GROUP BY seller_id
),
opinions AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN {{current_reviews}} USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT sales.*, coalesce(reviews, 0) AS review_count, avg_review_score FROM sales LEFT JOIN opinions USING (seller_id)
