WITH distances AS (
    SELECT state, salary, salary - avg(salary) OVER (PARTITION BY state) AS in_state,
           salary - avg(salary) OVER () AS in_company
    FROM employees
)
SELECT state, count(salary) AS salary_count,
       CASE WHEN min(salary) < max(salary) THEN avg(in_state ^ 3) / avg(in_state ^ 2) ^ 1.5 END AS state_skew,
       (SELECT CASE WHEN min(salary) < max(salary) THEN avg(in_company ^ 3) / avg(in_company ^ 2) ^ 1.5 END
        FROM distances) AS company_skew
FROM distances
GROUP BY state
