WITH typed AS (
    SELECT *,
           if(regexp_full_match(pickup_time, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *'),
              try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), NULL) AS pickup_at,
           (epoch_us(pickup_at) - epoch_us(order_time)) / 60e6 AS wait_minutes,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS minutes
    FROM delivery_orders
)
SELECT runner_id,
       count(*) AS orders,
       count(*) FILTER (km > 0) AS delivered,
       100 * delivered / count(*) AS success_pct,
       avg(wait_minutes) FILTER (km > 0 AND wait_minutes > 1) AS avg_pickup_minutes,
       avg(km) FILTER (km > 0) AS avg_km,
       max(minutes) FILTER (km > 0) - min(minutes) FILTER (km > 0) AS duration_range,
       avg(60 * km / minutes) FILTER (km > 0 AND minutes > 0) AS avg_speed_kmh,
       min(60 * km / minutes) FILTER (km > 0 AND minutes > 0) AS min_speed_kmh,
       max(60 * km / minutes) FILTER (km > 0 AND minutes > 0) AS max_speed_kmh
FROM typed
WHERE runner_id IS NOT NULL
GROUP BY runner_id
