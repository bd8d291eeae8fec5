WITH staff AS (
    SELECT dept, salary FROM employees WHERE dept IS NOT NULL AND salary IS NOT NULL
), depts AS (
    SELECT dept, count(*) AS staff_count, avg(salary) AS avg_salary, sum(salary) AS payroll FROM staff GROUP BY dept
)
SELECT d.dept, staff_count, avg_salary,
       count(*) FILTER (salary::HUGEINT * staff_count < payroll) AS outsiders_below,
       count(*) FILTER (salary::HUGEINT * staff_count >= payroll) AS outsiders_at_or_above
FROM depts d
LEFT JOIN staff s ON s.dept <> d.dept
GROUP BY d.dept, staff_count, avg_salary
