WITH latest AS (
    SELECT last(plan_code ORDER BY start_date, plan_code) AS plan_code
    FROM subscriptions
    WHERE start_date <= DATE '2020-12-31'
    GROUP BY customer_id
)
SELECT plan_code, count(*) AS customers, 100 * customers / sum(customers) OVER () AS share_pct
FROM latest
GROUP BY plan_code
