SELECT (SELECT count(DISTINCT transaction_id) FROM bank_transactions) AS transactions,
       count(*) AS alerts,
       count(*) FILTER (alert_status IN ('Open', 'Escalated')) AS unresolved_alerts,
       count(*) FILTER (alert_type = 'Structuring') AS structuring_alerts,
       (SELECT count(*) FROM risk_profiles WHERE risk_rating = 'High') AS high_risk_customers
FROM aml_alerts
