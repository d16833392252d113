WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT job_role, company_type,
       count(*) AS headcount,
       sum(100 * pay)::DOUBLE / (100 * count(*)) AS avg_pay,
       (rank() OVER (PARTITION BY job_role ORDER BY avg_pay DESC))::INT AS rank_in_role,
       100 * avg_pay / nullif(sum(avg_pay) OVER (PARTITION BY job_role), 0) AS share_pct
FROM staff
GROUP BY job_role, company_type
