SELECT alert_id, transaction_id, alert_type, alert_date, alert_status,
       if(transaction_id IS NULL, 'no id', 'unknown id') AS reason
FROM aml_alerts a
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.transaction_id = a.transaction_id)
