WITH influencers AS (
    SELECT min(referrer.platform) AS platform,
           min(referrer.tier) AS tier,
           (100 * coalesce(sum(cost_usd), 0))::BIGINT AS spend,
           (100 * coalesce(sum(revenue_usd), 0))::BIGINT AS revenue
    FROM (SELECT DISTINCT * FROM web_events)
    WHERE referrer.influencer_id IS NOT NULL
    GROUP BY referrer.influencer_id
), labelled AS (
    SELECT unnest(['platform', 'tier']) AS dimension, unnest([platform, tier]) AS label,
           round(1000 * (revenue - spend) / spend) AS tenths
    FROM influencers
    WHERE spend <> 0
    UNION ALL
    SELECT 'tier', unnest(['Small', 'Medium', 'Large', 'Star']), NULL
)
SELECT dimension, label,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY if(dimension = 'platform', -median(tenths),
                       list_position(['Small', 'Medium', 'Large', 'Star'], label)) NULLS LAST,
                    label NULLS LAST
       ) AS place,
       count(tenths) AS influencers,
       min(tenths) / 10 AS min_roi,
       quantile_cont(tenths, 0.25) / 10 AS p25_roi,
       median(tenths) / 10 AS median_roi,
       quantile_cont(tenths, 0.75) / 10 AS p75_roi,
       max(tenths) / 10 AS max_roi
FROM labelled
GROUP BY dimension, label
