WITH keyed AS (
    SELECT 'orders' AS dataset, [order_id] AS key, accepted FROM cleaned_orders
    UNION ALL SELECT 'customers', [customer_id], accepted FROM cleaned_customers
    UNION ALL SELECT 'order_items', [order_id, order_item_id], accepted FROM cleaned_items
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential], accepted FROM cleaned_payments
    UNION ALL SELECT 'products', [product_id], accepted FROM typed_products
)
SELECT dataset, count(*) AS bronze_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       count(*) FILTER (accepted AND nth > 1) AS superseded_rows, count(*) FILTER (accepted AND nth = 1) AS silver_rows,
       coalesce(max(nth) FILTER (accepted), 0) AS max_versions
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, key, accepted) AS nth FROM keyed)
GROUP BY 1
