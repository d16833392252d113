WITH decoded AS (
    SELECT *,
           coalesce(order_value, 0) AS sales,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
    FROM delivery_orders
), labelled AS (
    SELECT sales, order_time::DATE - DATE '2020-06-15' AS day_no,
           unnest(['sales_region', 'platform', 'age_band', 'demographic', 'customer_type']) AS dimension,
           unnest([sales_region, platform, age_band, demographic, customer_type]) AS label
    FROM decoded
)
SELECT dimension, label,
       sum(if(day_no < 0, sales, 0))::DECIMAL(22, 2) AS sales_before,
       sum(if(day_no >= 0, sales, 0))::DECIMAL(22, 2) AS sales_after,
       (sales_after - sales_before)::DECIMAL(22, 2) AS sales_change,
       (10000 * sales_change)::DOUBLE / nullif(100 * sales_before, 0)::DOUBLE AS change_pct,
       if(change_pct IS NULL, NULL, rank() OVER (ORDER BY change_pct NULLS LAST))::INT AS impact_rank
FROM labelled
WHERE day_no BETWEEN -84 AND 83
GROUP BY dimension, label
