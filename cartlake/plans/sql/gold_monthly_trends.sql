SELECT year(purchase_month)::INT AS order_year, month(purchase_month)::INT AS order_month, count(*) AS total_orders,
       money_sum(price) AS total_revenue
FROM delivered_items
GROUP BY 1, 2
