-- DuckDB takes NaN and trailing commas for JSON; the job does not.
WITH objects AS (
    SELECT update_id, CASE WHEN json_valid(details) AND regexp_matches(details, '^\s*\{') THEN details END AS doc
    FROM order_updates
)
SELECT update_id,
       doc IS NOT NULL AS is_object,
       CASE WHEN json_type(doc, '$.channel') = 'VARCHAR' THEN doc ->> '$.channel' END AS channel,
       CASE WHEN json_type(doc, '$.attempt') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.attempt' AS BIGINT) END
           AS attempt,
       CASE WHEN json_type(doc, '$.refund') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.refund')::DOUBLE END
           AS refund,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
            THEN [CASE WHEN json_type(tag) = 'VARCHAR' THEN tag ->> '$' END FOR tag IN json_extract(doc, '$.tags[*]')]
       END AS tags,
       CASE WHEN json_type(doc, '$.ship.carrier') = 'VARCHAR' THEN doc ->> '$.ship.carrier' END AS carrier,
       CASE WHEN json_type(doc, '$.ship.boxes') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.ship.boxes' AS BIGINT) END
           AS boxes
FROM objects
