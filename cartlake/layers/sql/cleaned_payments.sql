SELECT *, order_id IS NOT NULL AND coalesce(payment_value > 0, false) AS accepted
FROM (
    SELECT * REPLACE (
        as_integer(payment_installments) AS payment_installments,
        as_number(payment_value) AS payment_value,
        in_utc(file_time) AS file_time)
    FROM raw_order_payments)
