WITH visits AS (
    SELECT visit_id,
           min(user_id) AS user_id,
           min(event_time) AS visit_start,
           count(*) FILTER (event_type = 1) AS page_views,
           count(*) FILTER (event_type = 2) AS cart_adds,
           count(*) FILTER (event_type = 4) AS impressions,
           count(*) FILTER (event_type = 5) AS ad_clicks,
           bool_or(event_type = 3)::INT AS purchase,
           CASE WHEN visit_start::DATE BETWEEN '2020-01-01' AND '2020-01-14' THEN 'A'
                WHEN visit_start::DATE BETWEEN '2020-01-15' AND '2020-01-28' THEN 'B'
                WHEN visit_start::DATE BETWEEN '2020-02-01' AND '2020-03-31' THEN 'C' END AS campaign,
           string_agg(page_name, ', ' ORDER BY sequence_number) FILTER (event_type = 2 AND product_id IS NOT NULL)
               AS cart_products
    FROM (SELECT DISTINCT * FROM web_events)
    GROUP BY visit_id
), exposed AS (
    SELECT *,
           CASE WHEN sum(ad_clicks) OVER own > 0 THEN 'clicked'
                WHEN sum(impressions) OVER own > 0 THEN 'saw' ELSE 'none' END AS exposure
    FROM visits
    WHERE user_id IS NOT NULL AND campaign IS NOT NULL
    WINDOW own AS (PARTITION BY campaign, user_id)
)
SELECT campaign, exposure,
       count(DISTINCT user_id) AS users,
       count(*) AS visits,
       avg(page_views) AS avg_page_views,
       avg(cart_adds) AS avg_cart_adds,
       100 * avg(purchase) AS purchase_pct,
       purchase_pct - max(if(exposure = 'none', purchase_pct, NULL)) OVER (PARTITION BY campaign) AS uplift_pp
FROM exposed
GROUP BY campaign, exposure
