SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, _quality_flag,
       if(file_name IS NULL, 'topic', 'file') AS origin, arrival_time,
       coalesce(order_status NOT IN ('delivered', 'shipped', 'canceled', 'processing', 'approved'), true)
           AS status_warning
FROM cleaned_orders
WHERE accepted
