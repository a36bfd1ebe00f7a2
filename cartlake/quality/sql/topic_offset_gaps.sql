SELECT kafka_partition, lag(kafka_offset) OVER sent + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count, lag(kafka_timestamp) OVER sent AS time_before,
       kafka_timestamp AS time_after
FROM json_messages
WINDOW sent AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
