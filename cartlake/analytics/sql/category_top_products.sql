SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id))::INT AS product_rank,
       product_id, item_count, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY product_category_name), 0) AS category_share
FROM (
    SELECT product_category_name, product_id, count(*) AS item_count, money_sum(price) AS revenue
    FROM delivered_items
    WHERE product_id IS NOT NULL
    GROUP BY 1, 2)
QUALIFY product_rank <= 5
