WITH dated AS (
    SELECT *,
           strftime(min(event_time) OVER visit, '%Y-%m') AS visit_month,
           bool_or(event_type = 3) OVER visit AS bought
    FROM (SELECT DISTINCT * FROM web_events)
    WINDOW visit AS (PARTITION BY visit_id)
)
SELECT coalesce(visit_month, 'all') AS period,
       count(DISTINCT visit_id) AS visits,
       count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, cookie_id)) FILTER (user_id IS NOT NULL) / nullif(users, 0) AS cookies_per_user,
       count(*) FILTER (event_type = 1) AS page_views,
       count(*) FILTER (event_type = 2) AS cart_adds,
       count(*) FILTER (event_type = 3) AS purchases,
       count(*) FILTER (event_type = 4) AS impressions,
       count(*) FILTER (event_type = 5) AS ad_clicks,
       100 * count(DISTINCT visit_id) FILTER (bought) / nullif(visits, 0) AS purchase_visit_pct,
       100 * count(DISTINCT visit_id) FILTER (event_type = 1 AND page_name = 'Checkout' AND NOT bought)
           / nullif(count(DISTINCT visit_id) FILTER (event_type = 1 AND page_name = 'Checkout'), 0)
           AS checkout_abandon_pct
FROM dated
GROUP BY ROLLUP (visit_month)
