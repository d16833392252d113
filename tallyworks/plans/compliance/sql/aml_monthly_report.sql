WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), entries AS (
    SELECT *, date_trunc('month', coalesce(booked_on, alert_date))::DATE AS month_start
    FROM (SELECT booked_on FROM ledger UNION ALL BY NAME SELECT * FROM aml_alerts)
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries
), report AS (
    SELECT month_start,
           count(booked_on) AS transactions,
           count(alert_id) AS alerts,
           count(*) FILTER (alert_type = 'Structuring') AS structuring,
           count(*) FILTER (alert_type = 'Velocity') AS velocity,
           count(*) FILTER (alert_status = 'Open') AS open_alerts,
           count(*) FILTER (alert_status = 'Escalated') AS escalated_alerts,
           count(*) FILTER (alert_status = 'Closed') AS closed_alerts,
           coalesce(avg(resolution_days) FILTER (alert_status = 'Closed'), 0) AS avg_resolution_days,
           count(*) FILTER (resolution_days > 7) AS sla_breaches,
           coalesce(100 * alerts / nullif(transactions, 0), 0) AS alert_rate_pct
    FROM months
    LEFT JOIN entries USING (month_start)
    GROUP BY month_start
)
SELECT r.*,
       if(p.alerts = 0, 0, 100 * (r.alerts - p.alerts) / p.alerts) AS alert_change_pct,
       if(p.sla_breaches = 0, 0, 100 * (r.sla_breaches - p.sla_breaches) / p.sla_breaches) AS breach_change_pct
FROM report r
LEFT JOIN report p ON p.month_start + INTERVAL 1 MONTH = r.month_start
