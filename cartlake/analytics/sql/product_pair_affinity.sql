WITH supports AS (SELECT product_id, count(*) AS n FROM basket_members GROUP BY 1)
SELECT product_a, product_b, pair_orders, a.n AS orders_a, b.n AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.n * b.n) AS lift
FROM copurchase_links
JOIN supports a ON a.product_id = product_a
JOIN supports b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 3
