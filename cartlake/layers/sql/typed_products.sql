SELECT * REPLACE (
           as_number(product_name_lenght) AS product_name_lenght,
           as_integer(product_photos_qty) AS product_photos_qty,
           as_number(product_weight_g) AS product_weight_g,
           as_number(product_length_cm) AS product_length_cm,
           as_number(product_height_cm) AS product_height_cm,
           as_number(product_width_cm) AS product_width_cm,
           in_utc(file_time) AS file_time),
       product_id IS NOT NULL AND product_category_name IS NOT NULL AS accepted
FROM raw_products
