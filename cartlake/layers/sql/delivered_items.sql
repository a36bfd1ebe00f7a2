SELECT i.*, o.* EXCLUDE (order_id),
       month_of(o.order_purchase_timestamp) AS purchase_month,
       coalesce(p.product_category_name, 'uncategorized') AS product_category_name,
       c.customer_id IS NOT NULL AS customer_found, c.customer_unique_id, c.customer_state, c.customer_zip_code_prefix
FROM stream_silver_order_items i
JOIN stream_silver_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
LEFT JOIN stream_silver_products p ON p.product_id = i.product_id
LEFT JOIN stream_silver_customers c ON c.customer_id = o.customer_id
