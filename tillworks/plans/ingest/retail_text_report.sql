WITH lines AS (
    SELECT folder, string_split(line, ',') AS fields FROM csv_lines WHERE folder IN ('orders', 'order_items')
), order_lines AS (
    SELECT fields[1] AS order_key, fields[4] AS status
    FROM lines
    WHERE folder = 'orders' AND len(fields) = 4 AND regexp_full_match(fields[1], '[0-9]+')
), item_lines AS (
    SELECT fields[2] AS order_key, TRY_CAST(fields[4] AS BIGINT) AS quantity,
           TRY_CAST(fields[5] AS DECIMAL(18, 2)) AS subtotal
    FROM lines
    WHERE folder = 'order_items' AND len(fields) = 6 AND regexp_full_match(fields[2], '[0-9]+')
      AND regexp_full_match(fields[4], '-?[0-9]{1,9}')
      AND regexp_full_match(fields[5], '-?[0-9]{1,9}(\.[0-9]{1,2})?')
)
SELECT (SELECT count(*) FROM order_lines JOIN item_lines USING (order_key)) AS inner_rows,
       (SELECT count(*) FROM order_lines FULL JOIN item_lines USING (order_key)) AS outer_rows,
       (SELECT count(*) FROM order_lines WHERE status = 'CLOSED') AS closed_orders,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM item_lines) AS units_sold,
       (SELECT max(subtotal) FROM item_lines) AS max_subtotal,
       (SELECT count(*) FROM lines) - (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM item_lines)
           AS skipped_lines
