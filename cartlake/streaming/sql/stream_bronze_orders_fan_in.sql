SELECT * EXCLUDE (file_name, file_time, kafka_timestamp, kafka_offset, kafka_partition),
       kafka_timestamp AS _kafka_timestamp, kafka_offset AS _kafka_offset, file_name AS _source_file
FROM received_orders
