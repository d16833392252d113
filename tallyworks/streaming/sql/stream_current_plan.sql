SELECT customer_id,
       last(plan_code ORDER BY start_date, plan_code) AS plan_code,
       max(start_date) AS plan_since,
       min(start_date) AS first_start,
       last(plan_code ORDER BY start_date, plan_code) = 4 AS churned
FROM subscriptions
GROUP BY customer_id
