WITH reviews AS (
    -- A review's weight is its share of its log line, so that weighted means count every line once.
    SELECT *,
           (resolution_hours > sla_target_hours) IS TRUE AS breached,
           1 / count(*) OVER (PARTITION BY opened_on, agent_id, category) AS weight
    FROM support_tickets
    WHERE desk = 'moderation'
)
SELECT CASE WHEN opened_on BETWEEN '2026-02-04' AND '2026-02-08' THEN 'incident'
            WHEN isodow(opened_on) = 1 THEN 'monday'
            WHEN isodow(opened_on) > 5 THEN 'weekend' ELSE 'weekday' END AS regime,
       count(DISTINCT opened_on) AS days,
       count(*) AS volume,
       volume / days AS avg_daily_volume,
       100 * avg(breached::INT) AS breach_pct,
       100 * sum(if(breached, 0, weight)) / sum(weight) AS avg_sla_pct
FROM reviews
GROUP BY regime
