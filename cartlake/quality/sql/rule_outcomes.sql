-- One row per input row, with whether it meets each rule of its dataset.
SELECT 'orders' AS dataset, order_id AS entity_id, NULL::VARCHAR AS line_id, arrival_time,
       file_name, kafka_partition, kafka_offset, [
    {'name': 'non_null_order_id', 'action': 'drop', 'met': order_id IS NOT NULL},
    {'name': 'non_null_customer_id', 'action': 'drop', 'met': customer_id IS NOT NULL},
    {'name': 'valid_purchase_timestamp', 'action': 'fail', 'met': order_purchase_timestamp IS NOT NULL},
    {'name': 'valid_order_status', 'action': 'warn',
     'met': order_status IN ('delivered', 'shipped', 'canceled', 'processing', 'approved')}] AS outcomes
FROM cleaned_orders
UNION ALL
SELECT 'customers', customer_id, NULL, file_time, file_name, NULL, NULL, [
    {'name': 'non_null_customer_id', 'action': 'drop', 'met': customer_id IS NOT NULL},
    {'name': 'valid_state', 'action': 'warn', 'met': customer_state IS NOT NULL}]
FROM cleaned_customers
UNION ALL
SELECT 'order_items', order_id, order_item_id, file_time, file_name, NULL, NULL, [
    {'name': 'non_null_order_id', 'action': 'drop', 'met': order_id IS NOT NULL},
    {'name': 'positive_price', 'action': 'drop', 'met': price > 0},
    {'name': 'valid_freight', 'action': 'warn', 'met': freight_value >= 0}]
FROM cleaned_items
UNION ALL
SELECT 'order_payments', order_id, payment_sequential, file_time, file_name, NULL, NULL, [
    {'name': 'non_null_order_id', 'action': 'drop', 'met': order_id IS NOT NULL},
    {'name': 'positive_payment', 'action': 'drop', 'met': payment_value > 0},
    {'name': 'valid_payment_type', 'action': 'warn',
     'met': payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')}]
FROM cleaned_payments
UNION ALL
SELECT 'products', product_id, NULL, file_time, file_name, NULL, NULL, [
    {'name': 'non_null_product_id', 'action': 'drop', 'met': product_id IS NOT NULL},
    {'name': 'non_null_category', 'action': 'drop', 'met': product_category_name IS NOT NULL}]
FROM typed_products
