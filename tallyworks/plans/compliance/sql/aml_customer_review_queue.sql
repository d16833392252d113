WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), splitters AS (
    SELECT DISTINCT customer_id FROM ledger
    WHERE amount >= 9000 AND amount < 10000 AND upper(translate(channel, '. ', '')) IN ('CASH', 'NEFT')
      AND customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id ORDER BY booked_on RANGE INTERVAL 6 DAYS PRECEDING) >= 4
), customers AS (
    SELECT customer_id, count(DISTINCT l.transaction_id) AS transactions, count(alert_id) AS unresolved_alerts
    FROM ledger l
    LEFT JOIN aml_alerts a ON a.transaction_id = l.transaction_id AND alert_status IN ('Open', 'Escalated')
    WHERE trim(customer_id, ' ') <> ''
    GROUP BY customer_id
), actions AS (
    SELECT c.customer_id, if(p.customer_id IS NULL, 'High', risk_rating) AS risk_rating, kyc_status,
           transactions, unresolved_alerts,
           c.customer_id IN (FROM splitters) AS file_report,
           p.customer_id IS NULL AS enrich_profile,
           p.customer_id IS NOT NULL AND kyc_status IS DISTINCT FROM 'Complete' AS refresh_kyc
    FROM customers c
    LEFT JOIN risk_profiles p ON p.customer_id = c.customer_id
)
SELECT * FROM actions WHERE file_report OR enrich_profile OR refresh_kyc
