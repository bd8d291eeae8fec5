SELECT student_name,
       avg(test1) FILTER (class_name = 'Algebra') AS algebra,
       avg(test1) FILTER (class_name = 'Biology') AS biology,
       avg(test1) FILTER (class_name = 'Drawing') AS drawing,
       avg(test1) FILTER (class_name = 'English') AS english,
       avg(test1) FILTER (class_name = 'History') AS history,
       avg(test1) FILTER (class_name = 'Music') AS music
FROM test_scores
GROUP BY student_name
