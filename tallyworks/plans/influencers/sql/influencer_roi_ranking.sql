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
SELECT * EXCLUDE (platform, tier),
       100 * ad_clicks / reach AS ctr_pct,
       100 * conversions / nullif(ad_clicks, 0) AS conv_rate_pct,
       spend / nullif(conversions, 0) AS cpa,
       revenue / nullif(spend, 0) AS romi,
       1000 * spend / nullif(impressions, 0) AS cpm,
       1000 * revenue / reach AS revenue_per_1k,
       round((100000 * (revenue - spend))::DOUBLE / nullif(100 * spend, 0)::DOUBLE) / 10 AS roi_pct,
       if(roi_pct IS NULL, NULL, rank() OVER (ORDER BY roi_pct DESC NULLS LAST)) AS roi_rank,
       CASE WHEN roi_pct >= 80 THEN 'SCALE' WHEN roi_pct >= 10 THEN 'MONITOR'
            WHEN roi_pct >= -20 THEN 'OPTIMIZE' WHEN roi_pct < -20 THEN 'DROP' END AS recommendation
FROM influencers
