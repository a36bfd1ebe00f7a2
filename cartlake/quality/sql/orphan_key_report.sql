SELECT link, missing_key, count(*) AS source_rows
FROM (
    SELECT 'items_to_orders' AS link, order_id AS missing_key
    FROM stream_silver_order_items ANTI JOIN stream_silver_orders USING (order_id)
    UNION ALL SELECT 'payments_to_orders', order_id
    FROM stream_silver_order_payments ANTI JOIN stream_silver_orders USING (order_id)
    UNION ALL SELECT 'orders_to_items', order_id
    FROM stream_silver_orders ANTI JOIN stream_silver_order_items USING (order_id)
    UNION ALL SELECT 'orders_to_payments', order_id
    FROM stream_silver_orders ANTI JOIN stream_silver_order_payments USING (order_id)
    UNION ALL SELECT 'items_to_products', product_id
    FROM stream_silver_order_items ANTI JOIN stream_silver_products USING (product_id)
    UNION ALL SELECT 'orders_to_customers', customer_id
    FROM stream_silver_orders ANTI JOIN stream_silver_customers USING (customer_id))
GROUP BY 1, 2
