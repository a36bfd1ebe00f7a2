SELECT customer_state, count(*) AS total_orders, money_sum(price) AS total_revenue
FROM delivered_items
WHERE customer_found
GROUP BY 1
