WITH compared AS (
    SELECT order_id, b.order_status AS batch_status, s.order_status AS stream_status,
           CASE WHEN s.order_id IS NULL THEN 'batch_only' WHEN b.order_id IS NULL THEN 'stream_only' ELSE 'differs' END
               AS verdict,
           concat_ws(',',
               if(b.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
               if(b.order_status IS DISTINCT FROM s.order_status, 'order_status', NULL),
               if(b.order_purchase_timestamp IS DISTINCT FROM s.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(b.order_approved_at IS DISTINCT FROM s.order_approved_at, 'order_approved_at', NULL),
               if(b.order_delivered_customer_date IS DISTINCT FROM s.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(b.order_estimated_delivery_date IS DISTINCT FROM s.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)) AS changed
    FROM batch_silver_orders b
    FULL JOIN stream_silver_orders s USING (order_id)
)
SELECT order_id, verdict, if(verdict = 'differs', changed, NULL) AS changed_columns, batch_status, stream_status
FROM compared
WHERE changed <> ''
