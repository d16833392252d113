WITH steps AS (
    SELECT *,
           (row_number() OVER history)::INT AS step_no,
           lag(plan_code) OVER history AS from_plan,
           (start_date - lag(start_date) OVER history)::INT AS days_on_previous
    FROM (SELECT DISTINCT * FROM subscriptions)
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, plan_code)
)
SELECT year(start_date)::INT AS move_year, from_plan, plan_code AS to_plan,
       count(*) AS moves,
       count(DISTINCT customer_id) AS customers,
       100 * moves / sum(moves) OVER (PARTITION BY move_year, from_plan) AS share_pct,
       avg(days_on_previous) AS avg_days
FROM steps
WHERE step_no > 1
GROUP BY move_year, from_plan, to_plan
