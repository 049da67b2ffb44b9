-- The five products that led the windows with the most cancellations.
SELECT (row_number() OVER (ORDER BY sum(orders_cancelled) DESC, top_product))::INTEGER AS rank_no, top_product,
       sum(orders_cancelled)::BIGINT AS total_cancelled
FROM {{inventory_windows}} GROUP BY top_product QUALIFY rank_no <= 5
