WITH sold AS (
    SELECT p_type, avg(100 * l_discount) AS discount, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
    GROUP BY p_partkey, p_type
)
SELECT p_type AS category,
       count(*) AS products,
       avg(discount) AS avg_discount_pct,
       sum(revenue) AS total_revenue,
       if(stddev_pop(discount) > 1e-9 AND stddev_pop(revenue) > 1e-9, corr(discount, revenue), NULL) AS correlation
FROM sold
GROUP BY p_type
