SELECT student_id,
       list_max(languages) AS highest,
       list_min(languages) AS lowest,
       list_filter(languages, lambda name, place: list_position(languages, name) = place) AS unique_languages,
       languages[2:5] AS second_to_fifth,
       list_sort(languages, 'ASC', 'NULLS LAST') AS sorted_up,
       list_sort(languages, 'DESC', 'NULLS LAST') AS sorted_down,
       CASE WHEN languages IS NOT NULL THEN coalesce(list_position(languages, 'Korvo'), 0)::BIGINT END
           AS korvo_position,
       list_filter(languages, lambda name: name IS DISTINCT FROM 'Korvo') AS without_korvo,
       CASE WHEN korvo_position > 0 THEN true WHEN list_count(languages) = len(languages) THEN false END AS has_korvo
FROM student_profiles
