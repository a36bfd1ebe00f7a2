SELECT DISTINCT order_id, product_id FROM stream_silver_order_items WHERE product_id IS NOT NULL
