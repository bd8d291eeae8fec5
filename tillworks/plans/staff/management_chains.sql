WITH RECURSIVE chains AS (
    SELECT emp_id, emp_id AS top_id, 0::BIGINT AS chain_length,
           if(manager_id IS NULL, 'top', 'missing_manager') AS chain_end
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM employees)
    UNION ALL
    SELECT e.emp_id, top_id, chain_length + 1, chain_end
    FROM employees e
    JOIN chains c ON e.manager_id = c.emp_id
)
SELECT emp_id, top_id, chain_length, coalesce(chain_end, 'loop') AS chain_end
FROM employees
LEFT JOIN chains USING (emp_id)
