-- The rows and null cells of each of the star's nine tables.
WITH table_rows(table_name, cells) AS (
    SELECT 'dim_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_dim_customers}}
    UNION ALL SELECT 'dim_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_dim_orders}}
    UNION ALL SELECT 'dim_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_dim_products}}
    UNION ALL SELECT 'dim_product_category', [UNPACK(COLUMNS(*)::VARCHAR)] FROM category_translation
    UNION ALL SELECT 'dim_sellers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_dim_sellers}}
    UNION ALL SELECT 'fct_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_fct_orders}}
    UNION ALL SELECT 'fct_payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_fct_payments}}
    UNION ALL SELECT 'fct_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_fct_products}}
    UNION ALL SELECT 'fct_reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{retail_fct_reviews}}
),
star AS (
    SELECT unnest(['dim_customers', 'dim_orders', 'dim_products', 'dim_product_category', 'dim_sellers',
                   'fct_orders', 'fct_payments', 'fct_products', 'fct_reviews']) AS table_name
)
SELECT table_name, count(cells) AS row_count, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM star LEFT JOIN table_rows USING (table_name) GROUP BY table_name
