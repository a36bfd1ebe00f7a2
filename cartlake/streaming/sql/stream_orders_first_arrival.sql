SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       _quality_flag, arrival_time
FROM cleaned_orders
QUALIFY accepted AND row_number() OVER (
    PARTITION BY order_id
    ORDER BY arrival_time, kafka_offset NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST,
             order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
             order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
             order_estimated_delivery_date NULLS FIRST) = 1
