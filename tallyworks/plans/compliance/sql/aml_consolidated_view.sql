WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), first_alerts AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS alert_count
    FROM aml_alerts
    QUALIFY alert_id = min(alert_id) OVER (PARTITION BY transaction_id)
)
SELECT t.transaction_id, t.customer_id, booked_on, amount,
       if(p.customer_id IS NULL, 'Not Found', p.risk_rating) AS risk_rating,
       coalesce(p.kyc_status, 'Missing') AS kyc_status,
       if(p.customer_id IS NULL, 'Unknown', p.customer_segment) AS customer_segment,
       account_age_months,
       coalesce(a.alert_count, 0) AS alert_count,
       coalesce(a.alert_id, 'No Alert') AS alert_id,
       alert_type, alert_date, resolution_days,
       CASE WHEN p.customer_id IS NULL THEN 'CRITICAL: No Risk Profile'
            WHEN p.kyc_status IS NULL OR p.kyc_status = 'Missing' THEN 'WARN: Missing KYC'
            WHEN p.kyc_status = 'Expired' THEN 'WARN: KYC Expired'
            WHEN p.kyc_status = 'Pending' THEN 'INFO: KYC Pending'
            ELSE 'OK' END AS dq_flag
FROM ledger t
LEFT JOIN risk_profiles p ON p.customer_id = t.customer_id
LEFT JOIN first_alerts a ON a.transaction_id = t.transaction_id
