SELECT *, order_count / sum(order_count) OVER (PARTITION BY purchase_month) AS month_share
FROM (
    SELECT month_of(order_purchase_timestamp) AS purchase_month, _quality_flag AS quality_flag, count(*) AS order_count,
           count(*) FILTER (order_status = 'delivered') AS delivered_count, count(_kafka_offset) AS topic_count
    FROM stream_silver_orders
    GROUP BY 1, 2)
