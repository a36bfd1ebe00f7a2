-- The average is rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT payment_type, count(*) AS total_transactions, money_sum(payment_value) AS total_value,
       ((sum(round(payment_value * 1e6)::HUGEINT) // count(*) + 5000) // 10000) / 100 AS avg_transaction_value
FROM stream_silver_order_payments
JOIN stream_silver_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY 1
