-- Every product with its local and its English category name.
SELECT product_id, product_category_name, product_category_name_english AS category_name_en
FROM retail_products LEFT JOIN category_translation USING (product_category_name)
