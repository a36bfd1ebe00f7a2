SELECT product_category_name, count(*) AS total_orders, money_sum(price) AS total_revenue,
       money_sum(freight_value) AS total_freight
FROM delivered_items
GROUP BY 1
