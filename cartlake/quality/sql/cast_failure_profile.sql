WITH cells AS (
    SELECT 'orders' AS dataset, file_time, column_name, raw FROM raw_orders
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'customers', file_time, 'customer_zip_code_prefix', customer_zip_code_prefix FROM raw_customers
    UNION ALL
    SELECT 'order_items', file_time, column_name, raw FROM raw_order_items
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (shipping_limit_date, price, freight_value))
    UNION ALL
    SELECT 'order_payments', file_time, column_name, raw FROM raw_order_payments
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (payment_installments, payment_value))
    UNION ALL
    SELECT 'products', file_time, column_name, raw FROM raw_products
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (product_name_lenght, product_description_lenght,
        product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
), classed AS (
    SELECT *, coalesce(trim(raw, ' '), '') = '' AS missing, NOT missing AND CASE
        WHEN dataset = 'orders' OR column_name = 'shipping_limit_date' THEN as_instant(raw) IS NULL
        WHEN column_name IN ('customer_zip_code_prefix', 'payment_installments', 'product_photos_qty')
            THEN as_integer(raw) IS NULL
        ELSE as_number(raw) IS NULL END AS unreadable
    FROM cells
)
SELECT dataset, column_name, in_utc(file_time) AS file_time, count(*) AS row_count,
       count(*) FILTER (missing) AS missing_count, count(*) FILTER (unreadable) AS unreadable_count,
       min(raw) FILTER (unreadable) AS first_unreadable
FROM classed
GROUP BY 1, 2, 3
