SELECT student_name, 'English' AS class_name, avg(test1) FILTER (s.class_name = 'English') AS test1_avg
FROM test_scores s
GROUP BY student_name
UNION ALL
SELECT student_name, 'History', avg(test1) FILTER (class_name = 'History')
FROM test_scores
GROUP BY student_name
