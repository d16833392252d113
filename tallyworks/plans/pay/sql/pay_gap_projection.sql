WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
), roles AS (
    SELECT job_role,
           avg(pay) FILTER (gender = 'Male') AS men,
           avg(pay) FILTER (gender = 'Female') AS women,
           unnest(generate_series(1, 10))::INT AS year_no
    FROM staff
    GROUP BY job_role
)
SELECT job_role, year_no,
       men * 1.1 ^ (year_no - 1) AS male_pay,
       women * 1.1 ^ (year_no - 1) AS female_pay,
       male_pay - female_pay AS yearly_gap,
       sum(yearly_gap) OVER (PARTITION BY job_role ORDER BY year_no) AS cumulative_gap
FROM roles
WHERE men IS NOT NULL AND women IS NOT NULL
