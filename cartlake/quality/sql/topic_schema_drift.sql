SELECT member.key AS field_name,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       member.key IN ('order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                      'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date')
           AS in_schema,
       count(*) AS message_count, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM json_messages, json_each(body) AS member
GROUP BY 1, 2, 3
