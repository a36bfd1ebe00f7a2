SELECT a.order_status AS from_status, b.order_status AS to_status, count(*) AS transition_count,
       count(DISTINCT a.order_id) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.order_status) AS from_share,
       avg((epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9) AS mean_hours,
       median((epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9) AS median_hours
FROM order_status_history a
JOIN order_status_history b ON b.order_id = a.order_id AND b.version_no = a.version_no + 1
GROUP BY a.order_status, b.order_status
