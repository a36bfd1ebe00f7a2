WITH accounts AS (
    SELECT * FROM customer_versions
    WHERE file_time < TIMESTAMP '2024-10-01'
    QUALIFY file_time = max(file_time) OVER (PARTITION BY customer_id)
), payments AS (
    SELECT * FROM cleaned_payments
    WHERE accepted AND file_time < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_time DESC, payment_type DESC) = 1
), catalogue AS (
    SELECT product_id, trim(product_category_name, ' ') AS category FROM typed_products
    WHERE accepted AND file_time < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_time DESC, category DESC) = 1
), delivered AS (
    SELECT * FROM early_orders WHERE order_status = 'delivered'
), sold AS (
    SELECT * FROM early_items JOIN delivered USING (order_id)
), earlier (layer, dataset, rows_before) AS (
    SELECT 'bronze', 'orders', count(*) FROM cleaned_orders WHERE arrival_time < TIMESTAMP '2024-10-01'
    UNION ALL SELECT 'bronze', 'customers', count(*) FROM cleaned_customers WHERE file_time < TIMESTAMP '2024-10-01'
    UNION ALL SELECT 'bronze', 'order_items', count(*) FROM cleaned_items WHERE file_time < TIMESTAMP '2024-10-01'
    UNION ALL SELECT 'bronze', 'order_payments', count(*) FROM cleaned_payments WHERE file_time < TIMESTAMP '2024-10-01'
    UNION ALL SELECT 'bronze', 'products', count(*) FROM typed_products WHERE file_time < TIMESTAMP '2024-10-01'
    UNION ALL SELECT 'silver', 'orders', count(*) FROM early_orders
    UNION ALL SELECT 'silver', 'customers', count(*) FROM accounts
    UNION ALL SELECT 'silver', 'order_items', count(*) FROM early_items
    UNION ALL SELECT 'silver', 'order_payments', count(*) FROM payments
    UNION ALL SELECT 'silver', 'products', count(*) FROM catalogue
    UNION ALL SELECT 'gold', 'revenue_by_category', count(DISTINCT coalesce(category, 'uncategorized'))
              FROM sold LEFT JOIN catalogue USING (product_id)
    UNION ALL SELECT 'gold', 'revenue_by_region', count(DISTINCT [customer_state])
              FROM sold JOIN accounts USING (customer_id)
    UNION ALL SELECT 'gold', 'monthly_trends', count(DISTINCT month_of(order_purchase_timestamp)) FROM sold
    UNION ALL SELECT 'gold', 'payment_breakdown', count(DISTINCT [payment_type])
              FROM payments JOIN delivered USING (order_id)
)
SELECT layer, dataset, rows_before, row_count AS rows_after, if(layer = 'bronze', row_count, NULL) AS rows_read
FROM earlier
JOIN stream_table_sizes USING (layer, dataset)
