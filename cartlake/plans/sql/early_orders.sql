-- The current orders as of the third quarter's close.
SELECT * FROM ranked_orders
WHERE arrival_time < TIMESTAMP '2024-10-01'
QUALIFY place = min(place) OVER (PARTITION BY order_id)
