SELECT agent_id,
       count(*) AS tickets,
       count(*) FILTER (resolution_hours <= sla_target_hours) AS sla_met,
       count(*) FILTER (resolution_hours > sla_target_hours) AS sla_breached,
       100 * sla_met / tickets AS sla_pct,
       avg(resolution_hours) AS avg_hours,
       avg(csat_score) AS avg_csat,
       coalesce(min(department), 'Unknown') AS department,
       coalesce(min(tier), 'Unknown') AS tier,
       CASE WHEN sla_pct < 75 AND avg_hours > 20 THEN 'Critical'
            WHEN sla_pct < 85 OR avg_hours > 15 THEN 'Warning' ELSE 'Healthy' END AS health
FROM support_tickets
LEFT JOIN employees ON employee_id = agent_id
WHERE desk = 'support'
GROUP BY agent_id
