-- The five products that led the inventory fact's windows with the most cancellations.
WITH products AS (
    SELECT top_product, coalesce(sum(orders_cancelled), 0)::BIGINT AS total_cancelled
    FROM {{fct_inventory}} GROUP BY top_product
)
SELECT (row_number() OVER (ORDER BY total_cancelled DESC, top_product NULLS FIRST))::INTEGER AS rank_no, *
FROM products QUALIFY rank_no <= 5
