WITH training AS (
    SELECT class_name, test1::HUGEINT AS x, test2::HUGEINT AS y, test3::HUGEINT AS z
    FROM test_scores
    WHERE class_name IS NOT NULL AND test1 IS NOT NULL AND test2 IS NOT NULL AND test3 IS NOT NULL
), moments AS (
    SELECT class_name, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           n * sum(x * x) - sum(x) * sum(x) AS xx,
           n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(y * y) - sum(y) * sum(y) AS yy,
           n * sum(x * z) - sum(x) * sum(z) AS xz,
           n * sum(y * z) - sum(y) * sum(z) AS yz
    FROM training
    GROUP BY class_name
    HAVING n >= 10
), models AS (
    SELECT class_name,
           (xz * yy - yz * xy) / nullif(xx * yy - xy * xy, 0) AS test1_weight,
           (yz * xx - xz * xy) / nullif(xx * yy - xy * xy, 0) AS test2_weight,
           mean_z - test1_weight * mean_x - test2_weight * mean_y AS intercept
    FROM moments
)
SELECT class_name, count(*) AS training_rows, intercept, test1_weight, test2_weight,
       sqrt(avg((z - intercept - test1_weight * x - test2_weight * y) ^ 2)) AS rms_error
FROM models
JOIN training USING (class_name)
GROUP BY class_name, intercept, test1_weight, test2_weight
