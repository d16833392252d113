WITH steps AS (
    SELECT *,
           (row_number() OVER history)::INT AS step_no,
           lag(plan_code) OVER history AS from_plan,
           (start_date - lag(start_date) OVER history)::INT AS days_on_previous
    FROM (SELECT DISTINCT * FROM subscriptions)
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, plan_code)
)
SELECT customer_id, step_no, plan_code,
       CASE plan_code WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                      WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       start_date, from_plan, days_on_previous
FROM steps
