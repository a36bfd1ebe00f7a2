WITH numbered AS (
    SELECT order_id, order_status, kafka_timestamp,
           row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS nth
    FROM cleaned_orders
    WHERE kafka_offset IS NOT NULL AND order_id IS NOT NULL AND order_status IS NOT NULL
), runs AS (
    SELECT order_id, order_status, min(nth) AS first_nth, min(kafka_timestamp) AS valid_from, count(*) AS message_count
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY order_id, order_status ORDER BY nth) AS run FROM numbered)
    GROUP BY order_id, order_status, run
)
SELECT order_id, (row_number() OVER later)::INT AS version_no, order_status, valid_from,
       lead(valid_from) OVER later AS valid_to, valid_to IS NULL AS is_current, message_count
FROM runs
WINDOW later AS (PARTITION BY order_id ORDER BY first_nth)
