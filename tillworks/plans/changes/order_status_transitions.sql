WITH changes AS (
    SELECT DISTINCT order_id, update_id, order_status, changed_at, floor(epoch(changed_at)) AS seconds
    FROM order_updates WHERE changed_at IS NOT NULL
), steps AS (
    SELECT lag(order_status) OVER history AS from_status, order_status AS to_status,
           seconds - lag(seconds) OVER history AS waited
    FROM changes WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(waited) / 3600 AS avg_hours
FROM steps WHERE waited IS NOT NULL GROUP BY from_status, to_status
