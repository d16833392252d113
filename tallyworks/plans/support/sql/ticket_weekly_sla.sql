SELECT date_trunc('week', opened_on)::DATE AS week_start,
       (row_number() OVER (ORDER BY week_start))::INT AS week_index,
       count(*) AS tickets,
       100 * count(*) FILTER (resolution_hours <= sla_target_hours) / count(*) AS sla_pct,
       avg(resolution_hours) AS avg_hours
FROM support_tickets
WHERE desk = 'support'
GROUP BY week_start
