SELECT customer_state, count(*) AS order_count, count(*) FILTER (late) AS late_count,
       late_count / order_count AS late_share, avg(duration) AS mean_days, quantile_cont(duration, 0.5) AS median_days,
       quantile_cont(duration, 0.9) AS p90_days
FROM (
    SELECT customer_state, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 8.64e10 AS duration
    FROM stream_silver_orders
    LEFT JOIN stream_silver_customers USING (customer_id)
    WHERE order_status = 'delivered' AND duration >= 0)
GROUP BY 1
