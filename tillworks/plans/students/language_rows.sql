SELECT student_id, first_name, (generate_subscripts(languages, 1) - 1)::INTEGER AS list_position,
       unnest(languages) AS language_name
FROM student_profiles
UNION ALL
SELECT student_id, first_name, NULL, NULL FROM student_profiles WHERE coalesce(len(languages), 0) = 0
