SELECT file_name,
       nullif(fields[list_position(head, 'order_id')], '') AS order_id,
       nullif(fields[list_position(head, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(head, 'order_status')], '') AS order_status,
       nullif(fields[list_position(head, 'order_purchase_timestamp')], '') AS order_purchase_timestamp,
       nullif(fields[list_position(head, 'order_approved_at')], '') AS order_approved_at,
       nullif(fields[list_position(head, 'order_delivered_carrier_date')], '') AS order_delivered_carrier_date,
       nullif(fields[list_position(head, 'order_delivered_customer_date')], '') AS order_delivered_customer_date,
       nullif(fields[list_position(head, 'order_estimated_delivery_date')], '') AS order_estimated_delivery_date,
       len(fields) <> len(head) AS malformed
FROM (SELECT file_name, lines[1] AS head, unnest(lines[2:]) AS fields FROM upload_lines)
WHERE ends_with(file_name, 'orders_dataset.csv')
