WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), entries AS (
    SELECT *, floor((coalesce(booked_on, alert_date) - DATE '2026-01-01') / 7)::INT + 1 AS week_no
    FROM (SELECT booked_on FROM ledger UNION ALL BY NAME SELECT * FROM aml_alerts)
), weeks AS (
    SELECT unnest(generate_series(min(week_no), max(week_no)))::INT AS week_no FROM entries
)
SELECT week_no,
       DATE '2026-01-01' + 7 * (week_no - 1) AS week_start,
       count(booked_on) AS transactions,
       count(alert_id) AS alerts,
       count(*) FILTER (alert_type = 'Structuring') AS structuring,
       count(*) FILTER (alert_type = 'Velocity') AS velocity,
       count(*) FILTER (alert_type = 'High-Risk Country') AS high_risk_country,
       count(*) FILTER (alert_type = 'Round-Amount') AS round_amount,
       count(*) FILTER (alert_type = 'Dormant-Reactivation') AS dormant,
       count(*) FILTER (alert_status = 'Open') AS open_alerts,
       count(*) FILTER (alert_status = 'Escalated') AS escalated_alerts,
       count(*) FILTER (alert_status = 'Closed') AS closed_alerts,
       coalesce(avg(resolution_days) FILTER (alert_status = 'Closed'), 0) AS avg_resolution_days,
       count(*) FILTER (resolution_days > 7) AS sla_breaches,
       coalesce(100 * alerts / nullif(transactions, 0), 0) AS alert_rate_pct
FROM weeks
LEFT JOIN entries USING (week_no)
GROUP BY week_no
