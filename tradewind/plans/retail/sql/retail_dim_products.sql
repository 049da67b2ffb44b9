-- The product dimension.
SELECT product_id, product_category_name_english, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm
FROM retail_products LEFT JOIN category_translation USING (product_category_name)
