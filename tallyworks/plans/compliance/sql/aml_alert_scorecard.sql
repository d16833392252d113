WITH alerts AS (
    SELECT *, strftime(alert_date, '%Y-%m') AS alert_month FROM aml_alerts
), choices AS (
    SELECT *, unnest((SELECT list(DISTINCT alert_month) || ['Total'] FROM alerts)) AS period
    FROM (SELECT DISTINCT false AS all_types, alert_type FROM alerts UNION ALL SELECT true, NULL)
    UNION
    SELECT true, NULL, 'Total'
)
SELECT c.all_types, c.alert_type, c.period,
       count(alert_id) AS alerts,
       count(*) FILTER (alert_status = 'Open') AS open_alerts,
       count(*) FILTER (alert_status = 'Escalated') AS escalated_alerts,
       count(*) FILTER (alert_status = 'Closed') AS closed_alerts,
       count(*) FILTER (resolution_days > 7) AS sla_breaches
FROM choices c
LEFT JOIN alerts a
    ON (c.all_types OR a.alert_type IS NOT DISTINCT FROM c.alert_type) AND c.period IN ('Total', a.alert_month)
GROUP BY ALL
