WITH RECURSIVE shares AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS share,
           count(DISTINCT product_a) OVER () AS n
    FROM copurchase_links
), scores (step, product_id, neighbour_count, score) AS (
    SELECT 0, product_a, count(*), 1 / max(n) FROM shares GROUP BY product_a
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15 / max(n) + 0.85 * sum(score * share)
    FROM scores
    JOIN shares ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b
)
SELECT product_id, neighbour_count, score FROM scores WHERE step = 10
