WITH marked AS (
    SELECT *, coalesce(epoch_us(kafka_timestamp) - epoch_us(lag(kafka_timestamp) OVER sent) > 600000000, true) AS opens
    FROM order_events
    WHERE octet_length(kafka_value) > 0
    WINDOW sent AS (PARTITION BY kafka_value ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY kafka_value ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS burst
    FROM marked
)
SELECT max(kafka_partition) FILTER (opens) AS kafka_partition, max(kafka_offset) FILTER (opens) AS kafka_offset,
       min(in_utc(kafka_timestamp)) AS kafka_timestamp, count(*) AS copies,
       max(in_utc(kafka_timestamp)) AS last_copy_time
FROM numbered
GROUP BY kafka_value, burst
