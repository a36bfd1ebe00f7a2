WITH last_messages AS (
    SELECT * FROM ranked_orders WHERE kafka_offset IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY order_id)
)
SELECT customer_state, month_of(order_purchase_timestamp) AS purchase_month, count(DISTINCT order_id) AS order_count,
       count(*) AS item_count, money_sum(price) AS revenue
FROM last_messages
JOIN stream_silver_order_items USING (order_id)
JOIN stream_silver_customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY 1, 2
