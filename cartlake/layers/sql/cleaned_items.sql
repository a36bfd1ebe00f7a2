SELECT *, order_id IS NOT NULL AND coalesce(price > 0, false) AS accepted
FROM (
    SELECT * REPLACE (
        as_instant(shipping_limit_date) AS shipping_limit_date,
        as_number(price) AS price,
        as_number(freight_value) AS freight_value,
        in_utc(file_time) AS file_time)
    FROM raw_order_items)
