WITH steps AS (
    SELECT file_time, order_delivered_customer_date AS delivered_at,
           to_json([customer_id, order_status, order_purchase_timestamp::VARCHAR, order_approved_at::VARCHAR,
                    order_delivered_carrier_date::VARCHAR, order_delivered_customer_date::VARCHAR,
                    order_estimated_delivery_date::VARCHAR])::VARCHAR AS fields,
           lag(fields) OVER merged AS old_fields, lag(delivered_at) OVER merged AS old_delivered_at
    FROM batch_order_versions
    WINDOW merged AS (PARTITION BY order_id ORDER BY file_time)
), effects AS (
    SELECT file_time, count(fields) - count(old_fields) AS inserted,
           count(*) FILTER (fields <> old_fields) AS updated, count(*) FILTER (fields = old_fields) AS unchanged,
           count(old_delivered_at) FILTER (delivered_at IS NULL) AS lost_delivery_times
    FROM (SELECT DISTINCT in_utc(file_time) AS file_time FROM raw_orders)
    LEFT JOIN steps USING (file_time)
    GROUP BY 1
)
SELECT *, (sum(inserted) OVER (ORDER BY file_time))::BIGINT AS orders_after FROM effects
