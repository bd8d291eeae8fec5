SELECT e.emp_id, e.emp_name, e.manager_id, m.emp_name AS manager_name
FROM employees e
LEFT JOIN employees m ON m.emp_id = e.manager_id
