WITH staff AS (
    SELECT *, base_salary + coalesce(bonus, 0) AS pay FROM employees WHERE base_salary IS NOT NULL
), labelled AS (
    SELECT 'education' AS dimension, education AS label, pay FROM staff
    UNION ALL
    SELECT 'remote_work', remote_work, pay FROM staff
)
SELECT dimension, label,
       count(*) AS headcount,
       sum(100 * pay)::DOUBLE / (100 * count(*)) AS avg_pay,
       median(pay::DOUBLE) AS median_pay,
       100 * (avg_pay / nullif(avg(avg_pay) OVER (PARTITION BY dimension), 0) - 1) AS vs_mean_pct,
       100 * (avg_pay / nullif(min(avg_pay) OVER (PARTITION BY dimension), 0) - 1) AS vs_lowest_pct,
       (dense_rank() OVER (PARTITION BY dimension ORDER BY avg_pay DESC))::INT AS pay_rank
FROM labelled
WHERE label IS NOT NULL
GROUP BY dimension, label
