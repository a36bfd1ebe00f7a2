SELECT zip AS zip_code_prefix, count(*) AS point_count, median(y) AS lat, median(x) AS lng
FROM (SELECT DISTINCT as_integer(geo_zip_code_prefix) AS zip, as_number(geo_lat) AS y, as_number(geo_lng) AS x
      FROM raw_geolocation)
WHERE zip IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
GROUP BY 1
