WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
                THEN [nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
                      FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] END AS fields
    FROM csv_lines
    WHERE folder = 'orders' AND trim(line, ' ') <> ''
), typed AS (
    SELECT line_id, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS customer_id
    FROM records
)
SELECT line_id, order_id, fields[2] AS order_date, customer_id, fields[4] AS order_status,
       fields IS NULL OR len(fields) <> 4
           OR list_count([order_id, customer_id]) < list_count([fields[1], fields[3]]) AS malformed
FROM typed
