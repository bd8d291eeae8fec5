WITH lists AS (
    SELECT *, CASE WHEN scores2 IS NOT NULL THEN scores1[1:len(scores2)] END AS marks,
           coalesce(map_entries(properties), []) AS entries
    FROM student_profiles
)
SELECT student_id,
       list_sort(list_distinct(marks)) AS score_keys,
       [list_filter(scores2, lambda value, place: marks[place] = mark)[-1] FOR mark IN score_keys] AS score_values,
       [{key: asked, value: list_filter(answers, lambda answer: answer.question = asked)[-1].choice}
        FOR asked IN list_sort(list_distinct([answer.question FOR answer IN answers]))] AS answer_entries,
       list_sort(list_filter(entries, lambda entry: entry.key NOT IN ('first_name', 'last_name'))
                 || [{key: 'first_name', value: first_name}, {key: 'last_name', value: last_name}])
           AS merged_properties
FROM lists
