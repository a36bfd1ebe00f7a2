SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       kafka_timestamp AS _kafka_timestamp, kafka_offset AS _kafka_offset, _quality_flag
FROM ranked_orders
WHERE place = 1
