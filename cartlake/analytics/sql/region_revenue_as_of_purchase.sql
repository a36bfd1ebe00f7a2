WITH ends AS (
    SELECT customer_id, first(customer_state ORDER BY file_time) AS first_state FROM customer_versions GROUP BY 1
), placed AS (
    SELECT s.price, s.customer_state AS newest_state, if(v.file_time IS NULL, first_state, v.customer_state) AS state
    FROM delivered_items s
    JOIN ends USING (customer_id)
    ASOF LEFT JOIN customer_versions v ON v.customer_id = s.customer_id AND s.order_purchase_timestamp >= v.file_time
)
SELECT state AS customer_state, count(*) AS item_count, money_sum(price) AS revenue,
       count(*) FILTER (state IS DISTINCT FROM newest_state) AS moved_items
FROM placed
GROUP BY 1
