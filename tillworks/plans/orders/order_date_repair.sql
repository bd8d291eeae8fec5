WITH layouts (layout, shape) AS (
    VALUES ('yyyy-MM-dd HH:mm:ss', '9999-99-99 99:99:99'),
           ('yyyy-MM-dd HH:mm:ss.S', '9999-99-99 99:99:99.9'),
           ('yyyy-MM-dd', '9999-99-99'),
           ('yyyy/MM/dd HH:mm:ss', '9999/99/99 99:99:99'),
           ('dd-MM-yyyy', '99-99-9999')
), parsed AS (
    SELECT order_id, order_date, layout,
           CASE WHEN layout IS NOT NULL THEN try_strptime(order_date, [
               '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%d-%m-%Y', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S'
           ]) END AS any_time
    FROM retail_orders LEFT JOIN layouts ON regexp_replace(order_date, '[0-9]', '9', 'g') = shape
), dated AS (
    SELECT *, CASE WHEN any_time >= TIMESTAMP '0001-01-01' THEN any_time END AS placed_at FROM parsed
)
SELECT order_id, order_date, CASE WHEN placed_at IS NOT NULL THEN layout END AS layout, placed_at,
       floor(epoch(placed_at))::BIGINT AS epoch_seconds, date_trunc('week', placed_at)::DATE AS week_start
FROM dated
