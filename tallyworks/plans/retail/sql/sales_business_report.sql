WITH sales AS (
    SELECT coalesce(p_name, 'unknown') AS product,
           coalesce(p_type, 'unknown') AS category,
           strftime(l_shipdate, '%Y-%m') AS ship_month,
           l_extendedprice * (1 - l_discount) AS revenue,
           l_quantity AS units,
           100 * l_discount AS discount
    FROM lineitem
    LEFT JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
), months AS (
    SELECT ship_month, sum(revenue) AS revenue FROM sales GROUP BY ship_month
), figures(section, label, value) AS (
    SELECT 'total_revenue', 'all', sum(revenue) FROM sales
    UNION ALL SELECT 'total_units', 'all', sum(units) FROM sales
    UNION ALL SELECT 'avg_discount', 'all', avg(discount) FROM sales
    UNION ALL SELECT 'category_revenue', category, sum(revenue) FROM sales GROUP BY category
    UNION ALL SELECT 'category_units', category, sum(units) FROM sales GROUP BY category
    UNION ALL SELECT 'month_revenue', coalesce(ship_month, 'unknown'), revenue FROM months
    UNION ALL (SELECT 'top_product', product, sum(revenue) FROM sales GROUP BY product ORDER BY 3 DESC, 2 LIMIT 5)
    UNION ALL (SELECT 'top_discount', product, avg(discount) FROM sales GROUP BY product
               ORDER BY round(avg(discount), 8) DESC, product LIMIT 5)
    UNION ALL (SELECT 'best_month', * FROM months WHERE ship_month IS NOT NULL ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (SELECT 'worst_month', * FROM months WHERE ship_month IS NOT NULL ORDER BY 3, 2 LIMIT 1)
)
SELECT * FROM figures WHERE value IS NOT NULL
