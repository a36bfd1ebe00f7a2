WITH bills AS (
    SELECT order_id, sum(cents(price) + coalesce(cents(freight_value), 0))::BIGINT AS billed
    FROM stream_silver_order_items GROUP BY 1
), payments AS (
    SELECT order_id, sum(cents(payment_value))::BIGINT AS paid FROM stream_silver_order_payments GROUP BY 1
)
SELECT order_id, coalesce(billed, 0) AS billed_cents, coalesce(paid, 0) AS paid_cents,
       paid_cents - billed_cents AS difference_cents,
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN billed IS NULL THEN 'unbilled'
            WHEN difference_cents > 1 THEN 'overpaid' WHEN difference_cents < -1 THEN 'underpaid' END AS verdict
FROM bills
FULL JOIN payments USING (order_id)
WHERE verdict IS NOT NULL
