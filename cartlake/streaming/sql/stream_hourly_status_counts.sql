SELECT date_trunc('hour', kafka_timestamp) AS window_start, lower(trim(order_status, ' ')) AS order_status,
       count(*) AS message_count, max(kafka_timestamp) AS last_message_time
FROM unpacked_messages
WHERE order_id IS NOT NULL
GROUP BY 1, 2
