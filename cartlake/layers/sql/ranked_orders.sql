-- The accepted versions of each order; place 1 wins.
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_purchase_timestamp DESC, kafka_timestamp DESC, kafka_offset DESC, file_time DESC,
             customer_id DESC, order_status DESC, order_approved_at DESC, order_delivered_carrier_date DESC,
             order_delivered_customer_date DESC, order_estimated_delivery_date DESC) AS place
FROM cleaned_orders
WHERE accepted
