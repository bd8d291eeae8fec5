WITH tries AS (
    SELECT student_id, generate_subscripts(attempts, 1)::INTEGER AS attempt_no, unnest(attempts) AS marks
    FROM student_profiles
)
SELECT student_id, attempt_no, unnest(if(len(marks) > 0, marks, [NULL])) AS mark FROM tries
