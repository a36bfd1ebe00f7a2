WITH records AS (
    SELECT 'orders' AS dataset, file_time, [*COLUMNS(* EXCLUDE (file_name, file_time))] AS fields FROM raw_orders
    UNION ALL SELECT 'customers', file_time, [*COLUMNS(* EXCLUDE (file_name, file_time))] FROM raw_customers
    UNION ALL SELECT 'order_items', file_time, [*COLUMNS(* EXCLUDE (file_name, file_time))] FROM raw_order_items
    UNION ALL SELECT 'order_payments', file_time, [*COLUMNS(* EXCLUDE (file_name, file_time))] FROM raw_order_payments
    UNION ALL SELECT 'products', file_time, [*COLUMNS(* EXCLUDE (file_name, file_time))] FROM raw_products
)
SELECT dataset, in_utc(file_time) AS file_time, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS new_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, fields ORDER BY file_time) AS copy_no FROM records)
GROUP BY 1, 2
