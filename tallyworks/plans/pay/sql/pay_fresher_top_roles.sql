WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT job_role, industry, company_type,
       count(*) AS headcount,
       sum(100 * pay)::DOUBLE / (100 * count(*)) AS avg_pay,
       median(pay::DOUBLE) AS median_pay,
       max(pay)::DOUBLE AS max_pay,
       (dense_rank() OVER (ORDER BY avg_pay DESC))::INT AS pay_rank
FROM staff
WHERE experience_years BETWEEN 0 AND 2
GROUP BY job_role, industry, company_type
HAVING count(*) >= 10
ORDER BY avg_pay DESC, job_role NULLS LAST, industry NULLS LAST, company_type NULLS LAST
LIMIT 20
