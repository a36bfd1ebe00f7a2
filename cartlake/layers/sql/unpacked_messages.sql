SELECT body ->> 'order_id' AS order_id,
       body ->> 'customer_id' AS customer_id,
       body ->> 'order_status' AS order_status,
       body ->> 'order_purchase_timestamp' AS order_purchase_timestamp,
       body ->> 'order_approved_at' AS order_approved_at,
       body ->> 'order_delivered_carrier_date' AS order_delivered_carrier_date,
       body ->> 'order_delivered_customer_date' AS order_delivered_customer_date,
       body ->> 'order_estimated_delivery_date' AS order_estimated_delivery_date,
       kafka_timestamp, kafka_offset, kafka_partition
FROM json_messages
