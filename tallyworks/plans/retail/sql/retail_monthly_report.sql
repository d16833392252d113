WITH sales AS (
    SELECT *, date_trunc('month', o_orderdate)::DATE AS month_start
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    WHERE o_orderdate IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
), products AS (
    SELECT month_start, p_partkey AS product_id, p_type AS category, p_brand AS segment,
           sum(l_quantity) AS quantity,
           sum(l_extendedprice) AS revenue,
           sum(l_extendedprice * l_discount) AS discount,
           count(DISTINCT l_orderkey) AS holding
    FROM sales
    GROUP BY ALL
), months AS (
    SELECT month_start, count(DISTINCT l_orderkey) AS all_orders FROM sales GROUP BY month_start
)
SELECT products.* EXCLUDE (holding),
       100 * revenue / nullif(sum(revenue) OVER in_segment, 0) AS product_share_pct,
       100 * sum(revenue) OVER in_segment / nullif(sum(revenue) OVER in_category, 0) AS segment_share_pct,
       100 * sum(revenue) OVER in_category / nullif(sum(revenue) OVER in_month, 0) AS category_share_pct,
       100 * holding / all_orders AS penetration_pct,
       quantity = max(quantity) OVER in_segment AS top_in_segment,
       quantity = max(quantity) OVER in_category AS top_in_category
FROM products
JOIN months USING (month_start)
WINDOW in_segment AS (PARTITION BY month_start, category, segment),
       in_category AS (PARTITION BY month_start, category),
       in_month AS (PARTITION BY month_start)
