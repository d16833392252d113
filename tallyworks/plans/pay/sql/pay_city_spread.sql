WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT city,
       count(*) AS headcount,
       min(pay)::DOUBLE AS min_pay,
       quantile_cont(pay::DOUBLE, 0.25) AS p25_pay,
       quantile_cont(pay::DOUBLE, 0.5) AS median_pay,
       quantile_cont(pay::DOUBLE, 0.75) AS p75_pay,
       max(pay)::DOUBLE AS max_pay
FROM staff
GROUP BY city
