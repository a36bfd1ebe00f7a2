WITH sold AS (
    SELECT seller_id, count(*) AS item_count, money_sum(price) AS revenue FROM delivered_items GROUP BY 1
), served AS (
    SELECT seller_id, count(*) AS order_count, count(*) FILTER (late) AS late_orders,
           count(review_score) AS reviewed_orders, avg(review_score) AS mean_score
    FROM (
        SELECT DISTINCT seller_id, order_id,
               order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
        FROM delivered_items)
    LEFT JOIN latest_order_reviews USING (order_id)
    GROUP BY 1
), states AS (
    SELECT seller_id,
           first(trim(seller_state, ' ') ORDER BY file_time DESC, trim(seller_state, ' ') DESC) AS seller_state
    FROM raw_sellers
    GROUP BY 1
)
SELECT seller_id, seller_state, item_count, revenue, order_count, late_orders, reviewed_orders, mean_score
FROM sold
JOIN served USING (seller_id)
LEFT JOIN states USING (seller_id)
