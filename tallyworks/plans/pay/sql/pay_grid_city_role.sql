WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT city, job_role,
       count(*) AS headcount,
       median(pay::DOUBLE) AS median_pay,
       avg(pay) AS avg_pay,
       stddev_samp(pay) AS stddev_pay
FROM staff
GROUP BY ALL
