-- The current order lines as of the third quarter's close.
SELECT * FROM ranked_items
WHERE file_time < TIMESTAMP '2024-10-01'
QUALIFY place = min(place) OVER (PARTITION BY order_id, order_item_id)
