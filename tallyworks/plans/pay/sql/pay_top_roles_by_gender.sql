WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
), compared AS (
    SELECT * FROM staff WHERE gender IN ('Male', 'Female') AND job_role IS NOT NULL
), roles AS (
    SELECT job_role,
           (row_number() OVER (ORDER BY sum(100 * pay)::DOUBLE / (100 * count(*)) DESC, job_role))::INT AS place
    FROM compared
    GROUP BY job_role
)
SELECT job_role, gender, place,
       count(*) AS headcount,
       avg(pay) AS avg_pay,
       quantile_cont(pay::DOUBLE, 0.25) AS p25_pay,
       quantile_cont(pay::DOUBLE, 0.5) AS median_pay,
       quantile_cont(pay::DOUBLE, 0.75) AS p75_pay
FROM compared
JOIN roles USING (job_role)
WHERE place <= 5
GROUP BY ALL
