-- The five products that earned most from orders that were not cancelled.
WITH products AS (
    SELECT product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(order_total::DECIMAL(26, 2)), 0)::DOUBLE AS revenue
    FROM {{placements}} WHERE product_id IS NOT NULL AND NOT cancelled GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS rank_no, * FROM products QUALIFY rank_no <= 5
