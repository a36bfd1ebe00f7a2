SELECT order_id, review_id, review_score, review_text, review_answered_at
FROM (
    SELECT * REPLACE (as_integer(review_score) AS review_score, as_instant(review_answered_at) AS review_answered_at)
    FROM raw_order_reviews)
WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answered_at DESC, file_time DESC, review_id DESC, review_score DESC, review_text DESC) = 1
