WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), split_payments AS (
    SELECT * FROM ledger
    WHERE amount >= 9000 AND amount < 10000
      AND upper(translate(channel, '. ', '')) IN ('CASH', 'NEFT')
      AND trim(customer_id, ' ') <> ''
)
SELECT d.customer_id, d.span_end,
       count(*) AS txn_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       min(booked_on) AS first_day
FROM (SELECT DISTINCT customer_id, booked_on AS span_end FROM split_payments) d
JOIN split_payments p ON p.customer_id = d.customer_id AND p.booked_on BETWEEN d.span_end - 6 AND d.span_end
GROUP BY d.customer_id, d.span_end
HAVING count(*) >= 4
