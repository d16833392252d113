SELECT p_partkey AS product_id, p_name AS product, p_type AS category,
       avg(100 * l_discount) AS avg_discount_pct,
       sum(l_extendedprice * (1 - l_discount)) AS total_revenue
FROM lineitem
JOIN part ON p_partkey = l_partkey
WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
GROUP BY ALL
