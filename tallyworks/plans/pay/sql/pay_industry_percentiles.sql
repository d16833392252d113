WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT industry, company_type,
       count(*) AS headcount,
       sum(100 * pay)::DOUBLE / (100 * count(*)) AS avg_pay,
       quantile_cont(pay::DOUBLE, 0.25) AS p25_pay,
       quantile_cont(pay::DOUBLE, 0.75) AS p75_pay,
       quantile_cont(pay::DOUBLE, 0.9) AS p90_pay,
       (rank() OVER (ORDER BY avg_pay DESC))::INT AS pay_rank
FROM staff
GROUP BY industry, company_type
