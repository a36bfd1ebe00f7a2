SELECT order_id, order_item_id, product_id, price, median_price, product_items,
       if(price > median_price, 'high', 'low') AS direction
FROM stream_silver_order_items
JOIN (SELECT product_id, median(price) AS median_price, count(*) AS product_items
      FROM stream_silver_order_items GROUP BY 1) USING (product_id)
WHERE product_items >= 5 AND (price > 4 * median_price OR price < median_price / 4)
