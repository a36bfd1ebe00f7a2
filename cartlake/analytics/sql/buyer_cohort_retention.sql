WITH purchases AS (
    SELECT customer_unique_id AS buyer, month_of(order_purchase_timestamp) AS purchase_month,
           min(purchase_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM stream_silver_orders
    JOIN stream_silver_customers USING (customer_id)
    WHERE order_status = 'delivered' AND buyer IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT buyer) AS active_buyers, count(*) AS order_count, cohort_size,
       active_buyers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
