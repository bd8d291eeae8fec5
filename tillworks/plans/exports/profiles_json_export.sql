SELECT student_id, first_name, last_name, languages, list_sort(map_entries(properties)) AS properties,
       scores1, scores2, attempts, answers
FROM student_profiles
