SELECT * EXCLUDE (file_name, file_time, accepted, cutoff)
FROM (SELECT * REPLACE (as_number(product_description_lenght) AS product_description_lenght) FROM typed_products)
JOIN backfill_runs ON file_time < cutoff
QUALIFY row_number() OVER (
    PARTITION BY run, product_id
    ORDER BY file_time DESC, product_category_name DESC, product_name_lenght DESC, product_description_lenght DESC,
             product_photos_qty DESC, product_weight_g DESC, product_length_cm DESC, product_height_cm DESC,
             product_width_cm DESC) = 1
