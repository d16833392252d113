WITH reviews AS (
    -- A review's weight is its share of its log line, so that weighted means count every line once.
    SELECT *,
           (resolution_hours > sla_target_hours) IS TRUE AS breached,
           1 / count(*) OVER (PARTITION BY opened_on, agent_id, category) AS weight
    FROM support_tickets
    WHERE desk = 'moderation'
)
SELECT if(grouping(agent_id) = 0, 'moderator', 'category') AS grain, agent_id, category,
       count(*) AS volume,
       avg(resolution_hours) AS avg_hours,
       count(*) FILTER (qa_result = 'False Positive') AS false_positives,
       count(*) FILTER (qa_result = 'False Negative') AS false_negatives,
       100 * (false_positives + false_negatives) / volume AS error_rate_pct,
       count(*) FILTER (ticket_status = 'Escalated') AS escalations,
       100 * sum(if(breached, 0, weight)) / sum(weight) AS avg_sla_pct,
       100 * count(*) FILTER (NOT breached) / volume AS weighted_sla_pct,
       CASE WHEN grain = 'category' THEN NULL
            WHEN round(avg_sla_pct, 6) >= 97 THEN 'Top Performer'
            WHEN round(avg_sla_pct, 6) >= 93 THEN 'Standard'
            WHEN round(avg_sla_pct, 6) >= 88 THEN 'Needs Review' ELSE 'At Risk' END AS performance_tier
FROM reviews
GROUP BY GROUPING SETS ((agent_id), (category))
