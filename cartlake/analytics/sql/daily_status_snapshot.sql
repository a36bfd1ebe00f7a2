WITH calendar AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM order_status_history
)
SELECT snapshot_date, order_status, count(*) AS order_count,
       count(*) FILTER (valid_from::DATE = snapshot_date) AS entered_count
FROM calendar
JOIN order_status_history ON valid_from::DATE <= snapshot_date AND (is_current OR valid_to::DATE > snapshot_date)
GROUP BY 1, 2
