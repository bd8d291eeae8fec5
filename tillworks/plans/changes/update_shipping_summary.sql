WITH objects AS (
    SELECT DISTINCT update_id,
           CASE WHEN json_valid(details) AND regexp_matches(details, '^\s*\{') THEN details END AS doc
    FROM order_updates
)
SELECT CASE WHEN json_type(doc, '$.channel') = 'VARCHAR' THEN doc ->> '$.channel' END AS channel,
       CASE WHEN json_type(doc, '$.ship.carrier') = 'VARCHAR' THEN doc ->> '$.ship.carrier' END AS carrier,
       count(*) AS change_count,
       count(*) FILTER ((doc -> '$.gift')::VARCHAR = 'true') AS gift_count,
       coalesce(sum(TRY_CAST(doc ->> '$.ship.boxes' AS BIGINT))
                    FILTER (json_type(doc, '$.ship.boxes') LIKE '%BIGINT'), 0)::BIGINT AS box_count
FROM objects
WHERE doc IS NOT NULL
GROUP BY ALL
