WITH typed AS (
    SELECT customer_id,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           coalesce([(lower(trim(coalesce(item.exclusions, ''), ' ')) NOT IN ('', 'null', 'nan'))::INT
                     + (lower(trim(coalesce(item.extras, ''), ' ')) NOT IN ('', 'null', 'nan'))::INT
                     FOR item IN dishes], []) AS changes
    FROM delivery_orders
)
SELECT customer_id,
       count(*) AS orders,
       sum(len(changes))::BIGINT AS portions_ordered,
       sum(if(km > 0, len(changes), 0))::BIGINT AS portions_delivered,
       sum(if(km > 0, len([n FOR n IN changes IF n > 0]), 0))::BIGINT AS changed,
       portions_delivered - changed AS unchanged,
       sum(if(km > 0, len([n FOR n IN changes IF n = 2]), 0))::BIGINT AS both_changes,
       max(if(km > 0, len(changes), 0))::INT AS largest_order,
       avg(km) FILTER (km > 0) AS avg_km
FROM typed
GROUP BY customer_id
