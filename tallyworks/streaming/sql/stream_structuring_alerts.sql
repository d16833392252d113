WITH split_payments AS (
    SELECT * FROM bank_transactions
    WHERE amount >= 9000 AND amount < 10000
      AND upper(translate(channel, '. ', '')) IN ('CASH', 'NEFT')
      AND trim(customer_id, ' ') <> ''
), spans AS (
    SELECT d.customer_id, d.span_end, count(DISTINCT transaction_id) AS payments
    FROM (SELECT DISTINCT customer_id, booked_on AS span_end FROM split_payments) d
    JOIN split_payments p ON p.customer_id = d.customer_id AND p.booked_on BETWEEN d.span_end - 6 AND d.span_end
    GROUP BY d.customer_id, d.span_end
)
SELECT customer_id, min(span_end) AS first_alert_day, max(payments) AS peak_count
FROM spans
WHERE payments >= 4
GROUP BY customer_id
