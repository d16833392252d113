WITH steps AS (
    SELECT *,
           (row_number() OVER history)::INT AS step_no,
           lag(plan_code) OVER history AS from_plan,
           (start_date - lag(start_date) OVER history)::INT AS days_on_previous
    FROM (SELECT DISTINCT * FROM subscriptions)
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, plan_code)
), lags AS (
    SELECT min(start_date - first_trial) AS days
    FROM subscriptions
    JOIN (SELECT customer_id, min(start_date) AS first_trial FROM subscriptions WHERE plan_code = 0 GROUP BY ALL)
        USING (customer_id)
    WHERE plan_code = 3 AND start_date >= first_trial
    GROUP BY customer_id
)
SELECT count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (plan_code = 4) AS churned,
       count(*) FILTER (step_no = 2 AND from_plan = 0 AND plan_code = 4) AS churned_after_trial,
       100 * churned / nullif(customers, 0) AS churn_pct,
       100 * churned_after_trial / nullif(customers, 0) AS churn_after_trial_pct,
       count(DISTINCT customer_id) FILTER (plan_code = 3 AND year(start_date) = 2020) AS annual_2020,
       count(DISTINCT customer_id) FILTER (from_plan = 2 AND plan_code = 1 AND year(start_date) = 2020)
           AS downgrades_2020,
       (SELECT avg(days) FROM lags) AS avg_days_to_annual
FROM steps
