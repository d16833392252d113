WITH labelled AS (
    SELECT unnest(['department', 'job_role', 'education', 'city', 'gender', 'overtime', 'performance_rating', 'all'])
               AS dimension,
           unnest([department, job_role, education, city, gender, overtime, performance_rating, 'all']) AS label,
           term_date,
           coalesce(term_date, DATE '2026-06-30') - hire_date AS tenure
    FROM employees
)
SELECT dimension, label,
       count(*) AS headcount,
       count(*) - count(term_date) AS active,
       count(term_date) AS terminated,
       100 * terminated / headcount AS attrition_pct,
       100 * active / (SELECT nullif(count(*) - count(term_date), 0) FROM employees) AS active_share_pct,
       100 * terminated / (SELECT nullif(count(term_date), 0) FROM employees) AS leaver_share_pct,
       avg(tenure) FILTER (tenure >= 0) AS avg_tenure_days
FROM labelled
GROUP BY dimension, label
