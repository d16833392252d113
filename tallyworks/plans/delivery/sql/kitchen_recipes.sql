WITH portions AS (
    SELECT order_id, portion_no::INT AS portion_no, distance, item.dish,
           [[trim(entry, ' ') FOR entry IN string_split(lower(coalesce(listed, '')), ',')
             IF trim(entry, ' ') NOT IN ('', 'null', 'nan')]
            FOR listed IN [item.recipe, item.exclusions, item.extras]] AS lists
    FROM (SELECT *, unnest(dishes) AS item, generate_subscripts(dishes, 1) AS portion_no FROM delivery_orders)
)
SELECT dish, array_to_string(list_sort(list_distinct(lists[1])), ', ') AS ingredients, count(*) AS portions
FROM portions
WHERE dish IS NOT NULL
GROUP BY dish, ingredients
