WITH decoded AS (
    SELECT *,
           coalesce(order_value, 0) AS sales,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
    FROM delivery_orders
), cleaned AS (
    SELECT * REPLACE (if(lower(trim(segment, ' ')) NOT IN ('', 'null'), segment, 'unknown') AS segment),
           if(regexp_full_match(week_date, '\d\d?/\d\d?/\d\d'),
              try_strptime(regexp_replace(week_date, '(\d\d)$', '20\1'), '%d/%m/%Y'), NULL)::DATE AS week_start
    FROM decoded
)
SELECT week_start, sales_region, platform, segment, customer_type,
       week(week_start)::INT AS week_number,
       month(week_start)::INT AS month_number,
       year(week_start)::INT AS calendar_year,
       age_band, demographic,
       count(*) AS transactions,
       sum(sales)::DECIMAL(22, 2) AS sales_amount,
       (sign(sum(sales)) * ((200 * abs(sum(sales)) + count(*))::HUGEINT // (2 * count(*))) * 0.01)::DECIMAL(22, 2)
           AS avg_transaction
FROM cleaned
GROUP BY ALL
