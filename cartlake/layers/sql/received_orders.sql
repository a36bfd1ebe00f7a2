SELECT * REPLACE (in_utc(file_time) AS file_time) FROM raw_orders
UNION ALL BY NAME
SELECT * FROM unpacked_messages
