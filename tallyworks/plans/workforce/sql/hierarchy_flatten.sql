WITH RECURSIVE lines AS (
    SELECT employee_id, if(manager_id IS NULL, 'top', 'broken') AS chain_end,
           employee_id AS root_id, 0 AS depth, employee_id::VARCHAR AS id_path
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, chain_end, root_id, depth + 1, id_path || '/' || e.employee_id
    FROM employees e
    JOIN lines ON lines.employee_id = e.manager_id
)
SELECT employee_id, coalesce(chain_end, 'loop') AS chain_end, root_id, depth, id_path
FROM employees
LEFT JOIN lines USING (employee_id)
