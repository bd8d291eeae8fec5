SELECT manager_id, count(*) AS report_count,
       coalesce(list(age ORDER BY age) FILTER (age IS NOT NULL), []) AS ages,
       coalesce(list(DISTINCT dept ORDER BY dept) FILTER (dept IS NOT NULL), []) AS depts
FROM employees
WHERE manager_id IS NOT NULL
GROUP BY manager_id
