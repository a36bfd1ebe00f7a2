-- The winning row of each order in each delivery, cleaned as the batch branch does.
SELECT * EXCLUDE (file_name)
FROM (
    SELECT * REPLACE (
        lower(order_status) AS order_status,
        as_instant(order_purchase_timestamp) AS order_purchase_timestamp,
        as_instant(order_approved_at) AS order_approved_at,
        as_instant(order_delivered_carrier_date) AS order_delivered_carrier_date,
        as_instant(order_delivered_customer_date) AS order_delivered_customer_date,
        as_instant(order_estimated_delivery_date) AS order_estimated_delivery_date,
        in_utc(file_time) AS file_time)
    FROM raw_orders)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, file_time
    ORDER BY customer_id DESC, order_status DESC, order_purchase_timestamp DESC, order_approved_at DESC,
             order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
             order_estimated_delivery_date DESC) = 1
