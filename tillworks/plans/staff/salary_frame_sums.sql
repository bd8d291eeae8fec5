SELECT emp_id, dept, salary,
       (sum(salary) OVER (PARTITION BY dept))::BIGINT AS dept_total,
       (sum(salary) OVER band)::BIGINT AS band_total,
       (sum(salary) OVER pair)::BIGINT AS pair_total
FROM employees
WINDOW band AS (PARTITION BY dept ORDER BY salary RANGE BETWEEN CURRENT ROW AND 500 FOLLOWING),
       pair AS (PARTITION BY dept ORDER BY salary NULLS FIRST, emp_id ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
