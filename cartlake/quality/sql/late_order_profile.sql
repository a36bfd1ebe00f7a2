SELECT *, sum(row_count) OVER (PARTITION BY purchase_month ORDER BY months_later)
          / sum(row_count) OVER (PARTITION BY purchase_month) AS arrived_share
FROM (
    SELECT month_of(order_purchase_timestamp) AS purchase_month,
           date_diff('month', order_purchase_timestamp, arrival_time)::INT AS months_later, count(*) AS row_count
    FROM cleaned_orders
    WHERE accepted
    GROUP BY 1, 2)
