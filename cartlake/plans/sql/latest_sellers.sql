SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM (
    SELECT * REPLACE (
        as_integer(seller_zip_code_prefix) AS seller_zip_code_prefix, trim(seller_state, ' ') AS seller_state)
    FROM raw_sellers)
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY file_time DESC, seller_zip_code_prefix DESC, seller_city DESC, seller_state DESC) = 1
