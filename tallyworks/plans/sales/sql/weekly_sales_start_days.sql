WITH dated AS (
    SELECT if(regexp_full_match(week_date, '\d\d?/\d\d?/\d\d'),
              try_strptime(regexp_replace(week_date, '(\d\d)$', '20\1'), '%d/%m/%Y'), NULL)::DATE AS week_start
    FROM delivery_orders
)
SELECT dayname(week_start) AS weekday_name, count(DISTINCT week_start) AS weeks, count(*) AS transactions
FROM dated
GROUP BY weekday_name
