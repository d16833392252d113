WITH decoded AS (
    SELECT *,
           coalesce(order_value, 0) AS sales,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
    FROM delivery_orders
)
SELECT platform, age_band, demographic,
       count(*) AS transactions,
       sum(sales)::DECIMAL(22, 2) AS sales_amount,
       100 * sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY platform), 0) AS share_pct
FROM decoded
GROUP BY platform, age_band, demographic
