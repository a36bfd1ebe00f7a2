SELECT * EXCLUDE (file_time),
       CASE WHEN order_approved_at IS NULL THEN 'missing_approval'
            WHEN order_delivered_customer_date IS NULL THEN 'not_delivered' ELSE 'ok' END AS _quality_flag
FROM batch_order_versions
QUALIFY file_time = max(file_time) OVER (PARTITION BY order_id)
