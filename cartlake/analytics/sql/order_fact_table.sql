WITH billed AS (
    SELECT order_id, count(*) AS n, count(DISTINCT product_id) AS products, money_sum(price) AS goods,
           money_sum(freight_value) AS freight
    FROM stream_silver_order_items
    GROUP BY 1
), paid AS (
    SELECT order_id, count(*) AS n, money_sum(payment_value) AS total,
           first(payment_type ORDER BY payment_value DESC, payment_type) AS main_payment_type
    FROM stream_silver_order_payments
    GROUP BY 1
)
SELECT order_id, order_status, order_purchase_timestamp::DATE AS purchase_date, customer_unique_id, customer_state,
       coalesce(billed.n, 0) AS item_count, coalesce(products, 0) AS product_count, coalesce(goods, 0) AS goods_value,
       coalesce(freight, 0) AS freight_total, coalesce(paid.n, 0) AS payment_count, coalesce(total, 0) AS paid_value,
       main_payment_type
FROM stream_silver_orders
LEFT JOIN stream_silver_customers USING (customer_id)
LEFT JOIN billed USING (order_id)
LEFT JOIN paid USING (order_id)
