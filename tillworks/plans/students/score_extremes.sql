SELECT student_name, class_name, [test1, test2, test3] AS marks,
       list_max(marks) AS best_mark, list_min(marks) AS worst_mark
FROM test_scores
