SELECT *,
       CASE WHEN order_approved_at IS NULL THEN 'missing_approval'
            WHEN order_delivered_customer_date IS NULL THEN 'not_delivered' ELSE 'ok' END AS _quality_flag,
       coalesce(file_time, kafka_timestamp) AS arrival_time,
       order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AS accepted
FROM (
    SELECT * REPLACE (
        lower(trim(order_status, ' ')) AS order_status,
        as_instant(order_purchase_timestamp) AS order_purchase_timestamp,
        as_instant(order_approved_at) AS order_approved_at,
        as_instant(order_delivered_customer_date) AS order_delivered_customer_date,
        as_instant(order_estimated_delivery_date) AS order_estimated_delivery_date)
    FROM received_orders)
