-- DuckDB takes NaN and trailing commas for JSON; the job does not.
WITH objects AS (
    SELECT CASE WHEN json_valid(details) AND regexp_matches(details, '^\s*\{') THEN details END AS doc
    FROM order_updates
)
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'fraction'
            ELSE lower(field.type) END AS json_type,
       count(*) AS row_count
FROM objects, json_each(doc) AS field
GROUP BY ALL
