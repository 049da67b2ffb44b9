-- Every item sold, with the English name of its category.
SELECT retail_order_items.*, coalesce(category_name_en, 'unknown') AS category
FROM retail_order_items LEFT JOIN {{retail_fct_products}} USING (product_id)
