SELECT student_id,
       coalesce(len(languages), -1)::INTEGER AS language_count,
       coalesce(cardinality(properties)::INTEGER, -1) AS property_count,
       languages[1] AS first_language,
       properties['hair'] AS hair,
       answers[2].choice AS second_choice,
       struct_pack(first_name, last_name) AS full_name
FROM student_profiles
