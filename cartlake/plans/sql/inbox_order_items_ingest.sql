SELECT file_name,
       nullif(fields[list_position(head, 'order_id')], '') AS order_id,
       nullif(fields[list_position(head, 'order_item_id')], '') AS order_item_id,
       nullif(fields[list_position(head, 'product_id')], '') AS product_id,
       nullif(fields[list_position(head, 'seller_id')], '') AS seller_id,
       nullif(fields[list_position(head, 'shipping_limit_date')], '') AS shipping_limit_date,
       nullif(fields[list_position(head, 'price')], '') AS price,
       nullif(fields[list_position(head, 'freight_value')], '') AS freight_value,
       len(fields) <> len(head) AS malformed
FROM (SELECT file_name, lines[1] AS head, unnest(lines[2:]) AS fields FROM upload_lines)
WHERE ends_with(file_name, 'order_items_dataset.csv')
