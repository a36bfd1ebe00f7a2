SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM basket_members a
JOIN basket_members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY 1, 2
