WITH cases AS (
    SELECT * FROM support_tickets WHERE desk = 'support'
), cells AS (
    SELECT category, unnest((SELECT list(DISTINCT priority) FROM cases)) AS priority
    FROM (SELECT DISTINCT category FROM cases)
)
SELECT c.category, c.priority,
       count(ticket_id) AS tickets,
       count(*) FILTER (resolution_hours <= sla_target_hours) AS sla_met,
       count(*) FILTER (resolution_hours > sla_target_hours) AS sla_breached,
       coalesce(100 * sla_met / nullif(tickets, 0), 0) AS sla_pct,
       coalesce(avg(resolution_hours), 0) AS avg_hours,
       coalesce(avg(csat_score), 0) AS avg_csat
FROM cells c
LEFT JOIN cases t ON t.category IS NOT DISTINCT FROM c.category AND t.priority IS NOT DISTINCT FROM c.priority
GROUP BY c.category, c.priority
