WITH ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(revenue_cents) OVER best AS so_far,
           sum(revenue_cents) OVER () AS total
    FROM (SELECT product_id, sum(cents(price))::BIGINT AS revenue_cents FROM delivered_items GROUP BY 1)
    WHERE product_id IS NOT NULL
    WINDOW best AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, product_rank, revenue_cents, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN (so_far - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
