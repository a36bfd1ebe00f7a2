WITH first_lines AS (
    SELECT order_id, price
    FROM cleaned_items
    QUALIFY accepted AND row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY file_time, product_id NULLS FIRST, seller_id NULLS FIRST, shipping_limit_date NULLS FIRST,
                 price NULLS FIRST, freight_value NULLS FIRST) = 1
), first_months AS (
    SELECT year(order_purchase_timestamp)::INT AS order_year, month(order_purchase_timestamp)::INT AS order_month,
           count(*) AS items, money_sum(price) AS revenue
    FROM first_lines JOIN stream_orders_first_arrival USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY 1, 2
)
SELECT order_year, order_month, coalesce(items, 0) AS first_items, coalesce(revenue, 0) AS first_revenue,
       coalesce(total_orders, 0) AS latest_items, coalesce(total_revenue, 0) AS latest_revenue,
       round(latest_revenue - first_revenue, 2) AS revenue_gap
FROM first_months FULL JOIN gold_monthly_trends USING (order_year, order_month)
