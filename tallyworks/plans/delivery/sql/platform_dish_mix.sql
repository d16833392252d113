WITH sold AS (
    SELECT order_id, platform, item.dish
    FROM (SELECT order_id, platform, unnest(dishes) AS item FROM delivery_orders)
    WHERE item.dish IS NOT NULL
), cells AS (
    SELECT unnest((SELECT list(DISTINCT platform) FROM sold)) AS platform, dish FROM (SELECT DISTINCT dish FROM sold)
)
SELECT platform, dish,
       count(order_id) AS portions,
       100 * portions / sum(portions) OVER (PARTITION BY platform) AS share_pct
FROM cells
LEFT JOIN sold USING (platform, dish)
GROUP BY platform, dish
