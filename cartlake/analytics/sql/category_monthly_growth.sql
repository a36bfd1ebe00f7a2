WITH months AS (
    SELECT product_category_name, purchase_month, sum(price::VARCHAR::DECIMAL(30, 10)) AS amount
    FROM delivered_items GROUP BY 1, 2
), translations AS (
    SELECT trim(product_category_name, ' ') AS category,
           first(translated_name ORDER BY file_time DESC, translated_name DESC) AS translation
    FROM raw_category_names
    WHERE translated_name IS NOT NULL
    GROUP BY 1
)
SELECT m.product_category_name, m.purchase_month, coalesce(translation, m.product_category_name) AS translated_name,
       round(m.amount, 2)::DOUBLE AS revenue, coalesce(round(p.amount, 2), 0)::DOUBLE AS previous_revenue,
       round(sum(m.amount) OVER (PARTITION BY m.product_category_name ORDER BY m.purchase_month), 2)::DOUBLE
           AS running_revenue,
       revenue / nullif(previous_revenue, 0) AS growth_factor
FROM months m
LEFT JOIN months p
    ON p.product_category_name = m.product_category_name AND p.purchase_month = m.purchase_month - INTERVAL 1 MONTH
LEFT JOIN translations ON category = m.product_category_name
