-- Window revenue, credited to the product browsed most in the window.
SELECT top_product, count(*) AS window_count, sum(total_revenue::DECIMAL(26, 2))::DOUBLE AS revenue,
       row_number() OVER (ORDER BY revenue DESC, top_product) AS rank_no
FROM {{analytics_windows}} GROUP BY top_product
