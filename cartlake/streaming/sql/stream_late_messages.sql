SELECT *, (epoch_us(high_mark) - epoch_us(kafka_timestamp)) // 1000000 AS late_seconds
FROM (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, max(kafka_timestamp) OVER (
        PARTITION BY kafka_partition ORDER BY kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM json_messages)
WHERE kafka_timestamp < high_mark - INTERVAL 1 HOUR
