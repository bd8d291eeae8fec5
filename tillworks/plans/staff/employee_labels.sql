SELECT emp_id, salary || '|' || age AS salary_age, length(emp_name)::INTEGER AS name_length,
       emp_name LIKE '%Li%' OR emp_name LIKE '%li%' AS name_has_li
FROM employees
