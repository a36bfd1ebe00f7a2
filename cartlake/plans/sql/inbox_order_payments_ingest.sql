SELECT file_name,
       nullif(fields[list_position(head, 'order_id')], '') AS order_id,
       nullif(fields[list_position(head, 'payment_sequential')], '') AS payment_sequential,
       nullif(fields[list_position(head, 'payment_type')], '') AS payment_type,
       nullif(fields[list_position(head, 'payment_installments')], '') AS payment_installments,
       nullif(fields[list_position(head, 'payment_value')], '') AS payment_value,
       len(fields) <> len(head) AS malformed
FROM (SELECT file_name, lines[1] AS head, unnest(lines[2:]) AS fields FROM upload_lines)
WHERE ends_with(file_name, 'order_payments_dataset.csv')
