SELECT mark::INTEGER AS mark, count(given) AS times_given
FROM (
    SELECT unnest([test1, test2, test3]) AS mark, true AS given FROM test_scores
    UNION ALL
    SELECT unnest(generate_series(0, 100)), NULL
)
WHERE mark IS NOT NULL
GROUP BY mark
