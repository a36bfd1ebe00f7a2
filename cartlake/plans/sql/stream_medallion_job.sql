SELECT 'gold_revenue_by_category' AS gold_table, product_category_name AS group_label, total_orders AS total_count,
       total_revenue AS total_amount, total_freight, NULL::DOUBLE AS avg_value
FROM gold_revenue_by_category
UNION ALL
SELECT 'gold_revenue_by_region', customer_state, total_orders, total_revenue, NULL, NULL FROM gold_revenue_by_region
UNION ALL
SELECT 'gold_monthly_trends', printf('%04d-%02d', order_year, order_month), total_orders, total_revenue, NULL, NULL
FROM gold_monthly_trends
UNION ALL
SELECT 'gold_payment_breakdown', payment_type, total_transactions, total_value, NULL, avg_transaction_value
FROM gold_payment_breakdown
