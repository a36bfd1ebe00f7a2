SELECT time_bucket(INTERVAL 6 HOUR, kafka_timestamp) - to_hours(back) AS window_start,
       count(*) AS message_count, count(*) FILTER (NOT accepted) AS bad_count, bad_count / message_count AS bad_share
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM cleaned_orders WHERE kafka_offset IS NOT NULL)
GROUP BY 1
HAVING bad_count * 10 > message_count
