WITH staff AS (
    SELECT department, year(hire_date) AS hired, year(term_date) AS gone
    FROM employees
    WHERE (term_date < hire_date) IS NOT TRUE
), staff_years AS (
    SELECT *,
           unnest((SELECT generate_series(min(hired), max(greatest(hired, gone))) FROM staff))::INT AS calendar_year
    FROM staff
)
SELECT department, calendar_year,
       count(*) FILTER (hired = calendar_year) AS hires,
       count(*) FILTER (gone = calendar_year) AS exits,
       count(*) FILTER (hired <= calendar_year AND (gone IS NULL OR gone > calendar_year)) AS year_end_headcount,
       100 * exits / nullif(year_end_headcount + exits, 0) AS attrition_pct
FROM staff_years
GROUP BY department, calendar_year
