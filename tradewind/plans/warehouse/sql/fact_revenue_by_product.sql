-- The analytics fact's revenue, credited to the product that led each window.
SELECT top_product, count(*) AS window_count, coalesce(sum(total_revenue::DECIMAL(26, 2)), 0)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY revenue DESC, top_product NULLS FIRST) AS rank_no
FROM {{fct_analytics}} GROUP BY top_product
