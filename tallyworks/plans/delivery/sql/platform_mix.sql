WITH labelled AS (
    SELECT order_id, platform,
           unnest(['city', 'payment_method', 'hour', 'weekday']) AS dimension,
           unnest([city, payment_method, strftime(order_time, '%H'), dayname(order_time)]) AS label
    FROM delivery_orders
), cells AS (
    SELECT unnest((SELECT list(DISTINCT platform) FROM delivery_orders)) AS platform, *
    FROM (SELECT DISTINCT dimension, label FROM labelled)
)
SELECT c.platform, c.dimension, c.label,
       count(order_id) AS orders,
       100 * count(order_id) / sum(count(order_id)) OVER (PARTITION BY c.platform, c.dimension) AS share_pct
FROM cells c
LEFT JOIN labelled o ON o.platform = c.platform AND o.dimension = c.dimension AND o.label IS NOT DISTINCT FROM c.label
GROUP BY c.platform, c.dimension, c.label
