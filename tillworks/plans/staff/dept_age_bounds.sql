WITH bounds AS (
    SELECT dept, first(emp_id ORDER BY age, emp_id) AS youngest_id, min(age) AS smallest_age,
           last(emp_id ORDER BY age, emp_id) AS oldest_id, max(age) AS largest_age
    FROM employees
    WHERE age IS NOT NULL
    GROUP BY dept
)
SELECT emp_id, e.dept, age, youngest_id, smallest_age, oldest_id, largest_age,
       CASE WHEN age IS NOT NULL THEN max(emp_id) OVER (PARTITION BY e.dept, age) END AS last_so_far_id
FROM employees e
LEFT JOIN bounds b ON e.dept IS NOT DISTINCT FROM b.dept
