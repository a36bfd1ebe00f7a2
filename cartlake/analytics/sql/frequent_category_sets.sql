WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM stream_silver_order_items
    JOIN stream_silver_products USING (product_id)
), total AS (
    SELECT count(DISTINCT order_id) AS baskets FROM members
), subsets (order_id, names) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT order_id, list_append(names, category)
    FROM (SELECT * FROM subsets QUALIFY count(*) OVER (PARTITION BY names) >= 5)
    JOIN members USING (order_id)
    WHERE category > names[-1]
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS basket_count,
       basket_count / (SELECT baskets FROM total) AS support
FROM subsets
GROUP BY names
HAVING basket_count >= 5 AND basket_count * 500 >= (SELECT baskets FROM total)
