SELECT student_id,
       CASE WHEN list_count(attempts) = len(attempts) THEN flatten(attempts) END AS all_attempts,
       CASE WHEN scores1[1] BETWEEN 0 AND 100 AND scores2[1] BETWEEN 0 AND 100
            THEN generate_series(scores1[1], scores2[1], if(scores1[1] > scores2[1], -1, 1)) END AS mark_run,
       [scores1[1] FOR mark IN scores1] AS baseline
FROM student_profiles
