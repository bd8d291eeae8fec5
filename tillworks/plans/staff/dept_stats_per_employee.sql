SELECT emp_id, dept, salary,
       max(salary) OVER department AS max_salary,
       min(salary) OVER department AS min_salary,
       (sum(salary) OVER department)::BIGINT AS sum_salaries,
       count(emp_name) OVER department AS employee_count,
       avg(age) OVER department AS avg_age
FROM employees
WINDOW department AS (PARTITION BY dept)
