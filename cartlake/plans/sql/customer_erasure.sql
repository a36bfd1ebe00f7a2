WITH persons AS (
    SELECT DISTINCT customer_unique_id FROM erasure_requests WHERE customer_unique_id IS NOT NULL
), pairings AS (
    SELECT customer_unique_id, customer_id, count(*) AS own_rows
    FROM raw_customers SEMI JOIN persons USING (customer_unique_id)
    GROUP BY GROUPING SETS ((customer_unique_id, customer_id), (customer_id))
), counted AS (
    SELECT customer_unique_id AS person, customer_id,
           if(customer_id IS NULL, own_rows, (SELECT count(*) FROM raw_customers WHERE customer_id = p.customer_id)) AS bronze,
           (SELECT count(*) FROM stream_silver_customers WHERE customer_id = p.customer_id) AS silver,
           (SELECT count(*) FROM customer_change_feed WHERE customer_id = p.customer_id) AS feed,
           (SELECT count(*) FROM stream_silver_orders WHERE customer_id = p.customer_id) AS kept
    FROM pairings p
)
SELECT customer_unique_id, count(customer_id) AS account_count, coalesce(sum(bronze), 0)::BIGINT AS bronze_rows,
       coalesce(sum(silver), 0)::BIGINT AS silver_rows, coalesce(sum(feed), 0)::BIGINT AS feed_rows,
       coalesce(sum(kept), 0)::BIGINT AS orders_kept
FROM (FROM persons UNION ALL SELECT NULL)
LEFT JOIN counted ON person IS NOT DISTINCT FROM customer_unique_id
GROUP BY 1
