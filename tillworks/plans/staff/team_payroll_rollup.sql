WITH RECURSIVE reaches AS (
    SELECT emp_id AS member_id, manager_id AS head_id FROM employees
    UNION
    SELECT member_id, manager_id FROM reaches JOIN employees ON emp_id = head_id
)
SELECT head.emp_id,
       count(*) FILTER (member.manager_id = head.emp_id) AS direct_reports,
       count(member.emp_id) AS team_size,
       coalesce(sum(member.salary), 0)::BIGINT AS team_payroll
FROM employees head
LEFT JOIN (SELECT * FROM reaches WHERE member_id <> head_id) ON head_id = head.emp_id
LEFT JOIN employees member ON member.emp_id = member_id
GROUP BY head.emp_id
