SELECT date_trunc('month', start_date)::DATE AS month_start, count(DISTINCT (customer_id, start_date)) AS trials
FROM subscriptions
WHERE plan_code = 0
GROUP BY month_start
