SELECT report, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'order_fact_table' AS report, count(*) AS row_count, sum(item_count) AS total FROM order_fact_table
    UNION ALL SELECT 'revenue_cube', count(*), sum(order_count) FROM revenue_cube
    UNION ALL SELECT 'category_top_products', count(*), sum(item_count) FROM category_top_products
    UNION ALL SELECT 'product_abc_classes', count(*), sum(revenue_cents) FROM product_abc_classes
    UNION ALL SELECT 'buyer_rfm_scores', count(*), sum(spend_cents) FROM buyer_rfm_scores
    UNION ALL SELECT 'buyer_cohort_retention', count(*), sum(active_buyers) FROM buyer_cohort_retention
    UNION ALL SELECT 'delivery_performance_by_state', count(*), sum(late_count) FROM delivery_performance_by_state
    UNION ALL SELECT 'installment_schedule', count(*), sum(installment_count) FROM installment_schedule
    UNION ALL SELECT 'order_payment_reconciliation', count(*), sum(difference_cents) FROM order_payment_reconciliation
    UNION ALL SELECT 'late_delivery_model', count(late), sum(late::INT) FROM (
        SELECT order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
        FROM stream_silver_orders
        WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2024-07-01'))
