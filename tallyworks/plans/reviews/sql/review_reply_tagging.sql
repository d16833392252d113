WITH lines AS (
    SELECT review_id AS reply_no,
           generate_subscripts(string_split(classifier_reply, chr(10)), 1) AS line_no,
           string_split(unnest(string_split(classifier_reply, chr(10))), '|') AS fields
    FROM product_reviews
), tags AS (
    SELECT regexp_replace(fields[1], '\D', '', 'g')::BIGINT AS review_id,
           last([lower(regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')) FOR field IN fields]
                ORDER BY reply_no, line_no) AS tag
    FROM lines
    WHERE len(fields) >= 3 AND regexp_full_match(fields[1], '\D*(\d\D*){1,18}')
    GROUP BY ALL
), tagged AS (
    SELECT review_id, product,
           coalesce(tag[2], 'neutral') AS sentiment,
           coalesce(tag[3], 'other') AS theme,
           tag IS NOT NULL AS tagged
    FROM product_reviews
    LEFT JOIN tags USING (review_id)
)
SELECT * FROM tagged
