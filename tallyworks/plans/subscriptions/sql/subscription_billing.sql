WITH spells AS (
    SELECT customer_id, start_date, max(plan_code) AS plan_code,
           lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start
    FROM subscriptions
    GROUP BY customer_id, start_date
), charges AS (
    SELECT *, (start_date + to_months(elapsed::INT))::DATE AS payment_date
    FROM spells, unnest(range(0, datediff('month', start_date, DATE '2021-04-30') + 1)) months(elapsed)
    WHERE plan_code IN (1, 2) OR (plan_code = 3 AND elapsed % 12 = 0)
)
SELECT customer_id, payment_date, plan_code,
       [9.90, 19.90, 199.00][plan_code]::DECIMAL(12, 2) AS amount,
       row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS payment_no
FROM charges
WHERE payment_date <= DATE '2021-04-30' AND (next_start IS NULL OR payment_date < next_start)
