WITH plans AS (
    SELECT payment_type, month_of(order_purchase_timestamp) AS first_month, cents(payment_value) AS amount,
           if(payment_installments BETWEEN 1 AND 60, payment_installments, 1) AS n
    FROM stream_silver_order_payments
    JOIN stream_silver_orders USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT (first_month + to_months(k::INT))::DATE AS due_month, payment_type, count(*) AS installment_count,
       sum(amount // n + if(k = 0, amount % n, 0))::BIGINT AS due_cents
FROM (SELECT *, unnest(range(n)) AS k FROM plans)
GROUP BY 1, 2
