SELECT emp_id, dept, salary,
       lag(salary) OVER by_row AS previous_salary,
       lead(salary, 2, 0) OVER by_row AS second_next_salary
FROM employees
WINDOW by_row AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id)
