SELECT changed_at::DATE AS change_day, order_status, count(DISTINCT update_id) AS update_count,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM order_updates
WHERE changed_at IS NOT NULL
GROUP BY change_day, order_status
