WITH reviews AS (
    -- A review's weight is its share of its log line, so that weighted means count every line once.
    SELECT *,
           (resolution_hours > sla_target_hours) IS TRUE AS breached,
           1 / count(*) OVER (PARTITION BY opened_on, agent_id, category) AS weight
    FROM support_tickets
    WHERE desk = 'moderation'
), days AS (
    SELECT opened_on AS report_date,
           strftime(opened_on, '%U')::INT + (dayofweek(date_trunc('year', opened_on)) <> 0)::INT AS week_no,
           count(*) AS volume,
           count(*) FILTER (breached) AS breaches,
           count(*) FILTER (ticket_status = 'Escalated') AS escalations,
           count(*) FILTER (qa_result IN ('False Positive', 'False Negative')) AS errors,
           100 * sum(if(breached, 0, weight)) / sum(weight) AS avg_sla_pct,
           100 * (volume - breaches) / volume AS weighted_sla_pct,
           CASE WHEN round(avg_sla_pct, 6) < 90 THEN 'Critical'
                WHEN round(avg_sla_pct, 6) < 95 THEN 'Warning' ELSE 'Healthy' END AS status_flag
    FROM reviews
    GROUP BY opened_on
)
SELECT *,
       (sum(volume) OVER same_week)::BIGINT AS week_volume,
       avg(avg_sla_pct) OVER same_week AS week_avg_sla_pct
FROM days
WINDOW same_week AS (PARTITION BY year(report_date), week_no)
