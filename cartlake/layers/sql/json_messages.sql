-- Every message, with its payload as text if that is one JSON object.
SELECT kafka_partition, kafka_offset, in_utc(kafka_timestamp) AS kafka_timestamp,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
FROM (SELECT *, try(decode(kafka_value)) AS text FROM order_events)
