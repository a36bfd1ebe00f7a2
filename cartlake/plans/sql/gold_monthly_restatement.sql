WITH published AS (
    SELECT year(order_purchase_timestamp)::INT AS order_year, month(order_purchase_timestamp)::INT AS order_month,
           count(*) AS orders_before, money_sum(price) AS revenue_before
    FROM early_items
    JOIN early_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY 1, 2
)
SELECT order_year, order_month,
       CASE WHEN orders_before IS NULL THEN 'added' WHEN total_orders IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       orders_before, revenue_before, total_orders AS orders_after, total_revenue AS revenue_after
FROM published
FULL JOIN gold_monthly_trends USING (order_year, order_month)
WHERE orders_before IS DISTINCT FROM total_orders OR revenue_before IS DISTINCT FROM total_revenue
