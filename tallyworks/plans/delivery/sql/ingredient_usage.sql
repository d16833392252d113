WITH portions AS (
    SELECT order_id, portion_no::INT AS portion_no, distance, item.dish,
           [[trim(entry, ' ') FOR entry IN string_split(lower(coalesce(listed, '')), ',')
             IF trim(entry, ' ') NOT IN ('', 'null', 'nan')]
            FOR listed IN [item.recipe, item.exclusions, item.extras]] AS lists
    FROM (SELECT *, unnest(dishes) AS item, generate_subscripts(dishes, 1) AS portion_no FROM delivery_orders)
), quantities AS (
    SELECT *,
           ingredient IN lists[2] AS excluded,
           len(list_filter(lists[3], lambda extra: extra = ingredient)) AS added,
           (ingredient IN lists[1] AND NOT excluded)::INT + added AS quantity
    FROM (SELECT *, unnest(list_distinct(flatten(lists))) AS ingredient FROM portions)
)
SELECT ingredient,
       sum(added)::BIGINT AS times_extra,
       count(*) FILTER (excluded) AS times_excluded,
       sum(if(try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) > 0, quantity, 0))::BIGINT
           AS quantity_delivered
FROM quantities
GROUP BY ingredient
