WITH records AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
                THEN [nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
                      FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')] END AS fields
    FROM csv_lines
    WHERE folder = 'order_items' AND trim(line, ' ') <> ''
), typed AS (
    SELECT line_id, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(fields[5] AS FLOAT))
                THEN TRY_CAST(fields[5] AS FLOAT) END AS subtotal,
           CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(fields[6] AS FLOAT))
                THEN TRY_CAST(fields[6] AS FLOAT) END AS product_price
    FROM records
)
SELECT line_id, item_id, order_id, product_id, quantity, subtotal, product_price,
       fields IS NULL OR len(fields) <> 6
           OR list_count([item_id, order_id, product_id, quantity, subtotal, product_price]) < list_count(fields)
           AS malformed
FROM typed
