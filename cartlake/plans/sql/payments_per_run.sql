SELECT run, order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM cleaned_payments
JOIN backfill_runs ON file_time < cutoff
QUALIFY row_number() OVER (
    PARTITION BY run, order_id, payment_sequential
    ORDER BY file_time DESC, payment_type DESC, payment_installments DESC, payment_value DESC) = 1
