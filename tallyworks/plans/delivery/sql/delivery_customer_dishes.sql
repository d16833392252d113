SELECT customer_id, item.dish,
       count(*) AS portions_ordered,
       count(*) FILTER (try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) > 0) AS portions_delivered
FROM (SELECT customer_id, distance, unnest(dishes) AS item FROM delivery_orders)
WHERE item.dish IS NOT NULL
GROUP BY customer_id, item.dish
