WITH deliveries AS (
    SELECT file_time, count(*) AS input_rows, count(*) - count(order_purchase_timestamp) AS violations,
           if(violations > 0, 'aborted', 'committed') AS outcome,
           if(violations > 0, 0, count(*) FILTER (accepted)) AS accepted_rows
    FROM cleaned_orders
    WHERE file_time IS NOT NULL
    GROUP BY 1
), stored AS (
    SELECT order_id, file_time FROM cleaned_orders JOIN deliveries USING (file_time) WHERE accepted AND violations = 0
)
SELECT *, (SELECT count(DISTINCT order_id) FROM stored WHERE stored.file_time <= d.file_time) AS orders_after
FROM deliveries d
