SELECT i.order_id, i.order_item_id, i.seller_id, i.shipping_limit_date, m.kafka_partition, m.kafka_offset,
       m.kafka_timestamp AS shipped_at
FROM cleaned_items i
JOIN cleaned_orders m ON m.order_id = i.order_id AND m.order_status = 'shipped'
WHERE m.kafka_timestamp > i.shipping_limit_date AND m.kafka_timestamp <= i.shipping_limit_date + INTERVAL 720 HOUR
