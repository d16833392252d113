WITH typed AS (
    SELECT *,
           if(regexp_full_match(pickup_time, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *'),
              try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), NULL) AS pickup_at,
           (epoch_us(pickup_at) - epoch_us(order_time)) / 60e6 AS wait_minutes,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS minutes
    FROM delivery_orders
)
SELECT portions, count(*) AS orders, avg(wait_minutes) AS avg_prep_minutes,
       avg(wait_minutes / portions) AS minutes_per_portion
FROM (SELECT *, len(dishes)::INT AS portions FROM typed)
WHERE km > 0 AND portions > 0 AND wait_minutes > 1
GROUP BY portions
