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
SELECT platform,
       count(*) AS influencers,
       avg(100 * ad_clicks / reach) AS avg_ctr_pct,
       avg(100 * conversions / reach) AS avg_purchase_pct,
       nullif(corr(ad_clicks / reach, conversions / reach), 'nan') AS correlation
FROM influencers
GROUP BY platform
