SELECT grouping(product_category_name, customer_state, purchase_month)::INT AS rollup_level,
       product_category_name, customer_state, purchase_month,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, money_sum(price) AS revenue
FROM delivered_items
GROUP BY CUBE (product_category_name, customer_state, purchase_month)
HAVING count(*) > 0
