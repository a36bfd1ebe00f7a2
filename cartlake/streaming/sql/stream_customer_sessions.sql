WITH marked AS (
    SELECT customer_id, order_id, order_purchase_timestamp AS bought_at,
           bought_at > lag(bought_at) OVER (PARTITION BY customer_id ORDER BY bought_at) + INTERVAL 30 MINUTE AS opens
    FROM cleaned_orders
    WHERE accepted AND kafka_offset IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY bought_at) AS session_no FROM marked
)
SELECT customer_id, min(bought_at) AS session_start, max(bought_at) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, session_no
