SELECT * RENAME (
    kafka_timestamp AS _kafka_timestamp, kafka_offset AS _kafka_offset, kafka_partition AS _kafka_partition)
FROM unpacked_messages
