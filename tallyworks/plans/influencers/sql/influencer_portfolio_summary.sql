WITH influencers AS (
    SELECT referrer.influencer_id,
           min(referrer.platform) AS platform,
           min(referrer.tier) AS tier,
           count(DISTINCT cookie_id) AS reach,
           count(*) FILTER (event_type = 4) AS impressions,
           count(*) FILTER (event_type = 5) AS ad_clicks,
           count(*) FILTER (event_type = 3) AS conversions,
           coalesce(sum(cost_usd), 0)::DECIMAL(22, 2) AS spend,
           coalesce(sum(revenue_usd), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT DISTINCT * FROM web_events)
    WHERE referrer.influencer_id IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN grouping(platform) = 0 THEN 'platform' WHEN grouping(tier) = 0 THEN 'tier' ELSE 'all' END AS dimension,
       CASE WHEN grouping(platform) = 0 THEN platform WHEN grouping(tier) = 0 THEN tier ELSE 'all' END AS label,
       count(*) AS influencers,
       coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       100 * sum(revenue - spend) / nullif(sum(spend), 0) AS portfolio_roi_pct,
       avg(100 * (revenue - spend) / nullif(spend, 0)) AS avg_roi_pct,
       avg(revenue / nullif(spend, 0)) AS avg_romi,
       avg(spend / nullif(conversions, 0)) AS avg_cpa
FROM influencers
GROUP BY GROUPING SETS ((platform), (tier), ())
