SELECT emp_id, dept, salary,
       row_number() OVER by_row AS salary_position,
       rank() OVER by_salary AS rank_with_gaps,
       dense_rank() OVER by_salary AS rank_without_gaps,
       percent_rank() OVER by_salary AS relative_rank,
       cume_dist() OVER by_salary AS cumulative_share,
       (ntile(4) OVER by_row)::INTEGER AS quartile
FROM employees
WINDOW by_salary AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST),
       by_row AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id)
