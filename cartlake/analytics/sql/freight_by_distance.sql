WITH origins AS (
    SELECT seller_id, first(zip ORDER BY file_time DESC, zip DESC) AS zip
    FROM (SELECT *, as_integer(seller_zip_code_prefix) AS zip FROM raw_sellers)
    GROUP BY 1
), trips AS (
    SELECT price, freight_value,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2) AS h,
           2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) AS km
    FROM delivered_items
    LEFT JOIN origins USING (seller_id)
    LEFT JOIN zip_centroids a ON a.zip_code_prefix = origins.zip
    LEFT JOIN zip_centroids b ON b.zip_code_prefix = customer_zip_code_prefix
    WHERE freight_value >= 0
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight, sum(freight_value) / sum(price) AS freight_ratio
FROM trips
GROUP BY 1
