WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
)
SELECT job_role,
       count(*) FILTER (gender = 'Male') AS male_count,
       count(*) FILTER (gender = 'Female') AS female_count,
       avg(pay) FILTER (gender = 'Male') AS male_avg_pay,
       avg(pay) FILTER (gender = 'Female') AS female_avg_pay,
       median(pay::DOUBLE) FILTER (gender = 'Male') AS male_median_pay,
       median(pay::DOUBLE) FILTER (gender = 'Female') AS female_median_pay,
       100 * (male_avg_pay - female_avg_pay) / nullif(male_avg_pay, 0) AS gap_pct
FROM staff
WHERE gender IN ('Male', 'Female')
GROUP BY job_role
