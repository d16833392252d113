WITH typed AS (
    SELECT *,
           if(regexp_full_match(pickup_time, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *'),
              try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), NULL) AS pickup_at,
           (epoch_us(pickup_at) - epoch_us(order_time)) / 60e6 AS wait_minutes,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS minutes
    FROM delivery_orders
)
SELECT order_id, customer_id, runner_id, order_time, pickup_at,
       km AS distance_km,
       minutes AS duration_min,
       if(lower(trim(cancellation, ' ')) IN ('', 'null', 'nan'), NULL, trim(cancellation, ' ')) AS cancellation,
       (km > 0) IS TRUE AS delivered,
       coalesce(len(dishes), 0)::INT AS portions,
       wait_minutes,
       60 * km / nullif(minutes, 0) AS speed_kmh
FROM typed
