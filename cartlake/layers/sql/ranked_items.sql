-- The accepted versions of each order line; place 1 wins.
SELECT *, row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY shipping_limit_date DESC, file_time DESC, product_id DESC, seller_id DESC, price DESC,
             freight_value DESC) AS place
FROM cleaned_items
WHERE accepted
