WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place, unnest(['purchased', 'approved', 'shipped', 'delivered']) AS step,
           unnest([order_purchase_timestamp, order_approved_at, as_instant(order_delivered_carrier_date),
                   order_delivered_customer_date]) AS dated
    FROM stream_silver_orders
)
SELECT order_id, later.step || '_before_' || earlier.step AS fault,
       (epoch_us(earlier.dated) - epoch_us(later.dated)) / 3600e6 AS hours_early
FROM steps earlier JOIN steps later USING (order_id)
WHERE earlier.place < later.place AND earlier.dated > later.dated
