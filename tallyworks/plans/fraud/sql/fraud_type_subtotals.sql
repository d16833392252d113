SELECT CASE grouping(fraud_type, transaction_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'total' END
           AS grain,
       fraud_type, transaction_type,
       count(*) AS transactions,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       avg(amount) AS avg_amount
FROM upi_transactions
GROUP BY ROLLUP (fraud_type, transaction_type)
HAVING count(*) > 0
