WITH buyers AS (
    SELECT customer_unique_id,
           (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT
               AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(cents(price))::BIGINT AS spend_cents
    FROM delivered_items
    WHERE customer_unique_id IS NOT NULL
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
