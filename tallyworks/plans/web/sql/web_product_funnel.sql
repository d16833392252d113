WITH marked AS (
    SELECT *, bool_or(event_type = 3) OVER (PARTITION BY visit_id) AS bought FROM (SELECT DISTINCT * FROM web_events)
)
SELECT if(product_id IS NULL, 'category', 'product') AS grain, product_category, product_id,
       count(*) FILTER (event_type = 1) AS views,
       count(*) FILTER (event_type = 2) AS cart_adds,
       count(DISTINCT (visit_id, product_id)) FILTER (event_type = 2 AND NOT bought) AS abandoned,
       count(DISTINCT (visit_id, product_id)) FILTER (event_type = 2 AND bought) AS purchases,
       100 * cart_adds / nullif(views, 0) AS view_to_cart_pct,
       100 * purchases / nullif(cart_adds, 0) AS cart_to_purchase_pct,
       100 * purchases / nullif(views, 0) AS view_to_purchase_pct
FROM marked
WHERE product_id IS NOT NULL
GROUP BY GROUPING SETS ((product_category, product_id), (product_category))
