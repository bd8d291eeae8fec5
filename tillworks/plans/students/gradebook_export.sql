WITH classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY class_name NULLS FIRST))::INTEGER AS column_no
    FROM (SELECT DISTINCT class_name FROM test_scores)
)
SELECT students.student_name, column_no, classes.class_name, avg(test1) AS test1_avg
FROM (SELECT DISTINCT student_name FROM test_scores) students
CROSS JOIN classes
LEFT JOIN test_scores scores
    ON scores.student_name IS NOT DISTINCT FROM students.student_name
    AND scores.class_name IS NOT DISTINCT FROM classes.class_name
GROUP BY ALL
