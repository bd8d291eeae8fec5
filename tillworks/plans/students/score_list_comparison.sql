WITH lists AS (
    SELECT student_id, scores1, scores2, scores1 || scores2 AS joined,
           list_filter(joined, lambda mark, place: list_position(joined, mark) = place) AS in_either
    FROM student_profiles
)
SELECT student_id, in_either,
       list_filter(in_either, lambda mark: list_position(scores2, mark) IS NULL) AS only_first,
       list_filter(in_either, lambda mark: list_position(scores1, mark) + list_position(scores2, mark) > 0) AS in_both,
       array_to_string([coalesce(mark::VARCHAR, '*') FOR mark IN scores2], '|') AS second_text,
       CASE WHEN joined IS NOT NULL
            THEN [{score1: scores1[place], score2: scores2[place]}
                  FOR place IN generate_series(1, greatest(len(scores1), len(scores2)))] END AS paired,
       CASE WHEN joined IS NULL THEN NULL
            WHEN list_count(in_both) > 0 THEN true
            WHEN len(scores1) = 0 OR len(scores2) = 0 OR list_count(joined) = len(joined) THEN false END AS any_shared
FROM lists
