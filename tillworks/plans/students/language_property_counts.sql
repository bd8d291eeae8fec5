WITH spoken AS (
    SELECT student_id, unnest(languages) AS language_name FROM student_profiles
), described AS (
    SELECT student_id, unnest(map_keys(properties)) AS property_key, unnest(map_values(properties)) AS property_value
    FROM student_profiles
)
SELECT language_name, property_key, property_value, count(DISTINCT student_id) AS student_count
FROM spoken
JOIN described USING (student_id)
WHERE language_name IS NOT NULL
GROUP BY ALL
