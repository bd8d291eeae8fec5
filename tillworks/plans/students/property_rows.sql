SELECT student_id, first_name, unnest(map_keys(properties)) AS property_key,
       unnest(map_values(properties)) AS property_value
FROM student_profiles
