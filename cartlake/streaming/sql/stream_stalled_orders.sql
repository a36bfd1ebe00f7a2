SELECT order_id, kafka_timestamp AS silent_since, order_status,
       lead(kafka_timestamp) OVER (
           PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS resumed_at
FROM cleaned_orders
WHERE kafka_offset IS NOT NULL AND order_id IS NOT NULL
QUALIFY order_status IN ('processing', 'approved', 'invoiced', 'shipped')
    AND coalesce(resumed_at, (SELECT max(kafka_timestamp) FROM json_messages)) > silent_since + INTERVAL 336 HOUR
