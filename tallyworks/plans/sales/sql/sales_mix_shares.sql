WITH decoded AS (
    SELECT *,
           coalesce(order_value, 0) AS sales,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
    FROM delivery_orders
), labelled AS (
    SELECT period, sales, date_trunc('week', order_time) AS monday,
           unnest(['platform', 'sales_region', 'age_band', 'demographic']) AS dimension,
           unnest([platform, sales_region, age_band, demographic]) AS label
    FROM (SELECT *, unnest([strftime(order_time, '%Y-%m'), strftime(order_time, '%Y')]) AS period FROM decoded)
), weeks AS (
    SELECT period, dimension, label, count(*) AS n, sum(sales) AS total, avg(sales) AS ticket
    FROM labelled
    GROUP BY period, dimension, label, monday
)
SELECT period, dimension, label,
       sum(n)::BIGINT AS transactions,
       sum(total)::DECIMAL(22, 2) AS sales_amount,
       100 * sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY period, dimension), 0) AS share_pct,
       sales_amount / transactions AS avg_transaction,
       avg(ticket) AS mean_of_weekly_avg
FROM weeks
GROUP BY period, dimension, label
