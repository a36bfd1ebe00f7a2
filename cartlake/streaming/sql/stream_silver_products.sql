SELECT * EXCLUDE (file_name, file_time, accepted)
FROM (SELECT * REPLACE (trim(product_category_name, ' ') AS product_category_name) FROM typed_products)
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY file_time DESC, product_category_name DESC, product_name_lenght DESC, product_description_lenght DESC,
             product_photos_qty DESC, product_weight_g DESC, product_length_cm DESC, product_height_cm DESC,
             product_width_cm DESC) = 1
