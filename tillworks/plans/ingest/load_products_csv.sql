WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
                THEN [nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
                      FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] END AS fields
    FROM csv_lines
    WHERE folder = 'products'
), typed AS (
    SELECT line_id, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS category_id,
           CASE WHEN regexp_full_match(fields[5], ' *[0-9]{1,9}(\.[0-9]{1,2})? *')
                THEN TRY_CAST(fields[5] AS DECIMAL(18, 2)) END AS price
    FROM records
)
SELECT line_id, product_id, category_id, fields[3] AS product_name, fields[4] AS description, price,
       fields[6] AS image_url
FROM typed
WHERE len(fields) = 6 AND product_id IS NOT NULL
  AND (category_id IS NULL) = (fields[2] IS NULL) AND (price IS NULL) = (fields[5] IS NULL)
