WITH typed AS (
    SELECT cancellation,
           coalesce(len(dishes), 0)::INT AS portions,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS minutes
    FROM delivery_orders
)
SELECT count(*) AS orders,
       coalesce(sum(portions), 0)::BIGINT AS portions_ordered,
       count(*) FILTER (km > 0) AS delivered,
       count(*) FILTER (lower(trim(cancellation, ' ')) NOT IN ('', 'null', 'nan')) AS cancelled,
       max(portions) FILTER (km > 0) AS largest_delivery,
       min(minutes) FILTER (km > 0) AS shortest_minutes,
       max(minutes) FILTER (km > 0) AS longest_minutes,
       longest_minutes - shortest_minutes AS duration_range
FROM typed
