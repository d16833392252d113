WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT CASE WHEN experience_years = 0 THEN '0'
            WHEN experience_years BETWEEN 1 AND 2 THEN '1-2'
            WHEN experience_years BETWEEN 3 AND 5 THEN '3-5'
            WHEN experience_years BETWEEN 6 AND 10 THEN '6-10'
            WHEN experience_years BETWEEN 11 AND 15 THEN '11-15'
            WHEN experience_years > 15 THEN '16+'
            ELSE 'unknown' END AS experience_band,
       job_role,
       count(*) AS headcount,
       avg(base_salary) AS avg_base,
       avg(coalesce(bonus, 0)) AS avg_bonus,
       avg(pay) AS avg_pay,
       median(pay::DOUBLE) AS median_pay
FROM staff
GROUP BY ALL
