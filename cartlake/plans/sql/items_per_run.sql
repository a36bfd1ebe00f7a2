SELECT run, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM cleaned_items
JOIN backfill_runs ON file_time < cutoff
QUALIFY row_number() OVER (
    PARTITION BY run, order_id, order_item_id
    ORDER BY file_time DESC, product_id DESC, seller_id DESC, shipping_limit_date DESC, price DESC,
             freight_value DESC) = 1
