SELECT order_id, count(exported) > 0 AS in_export, count(DISTINCT update_id) AS change_count,
       min(changed_at) AS first_change, max(changed_at) AS last_change
FROM (
    SELECT order_id, true AS exported FROM retail_orders
    UNION ALL BY NAME
    SELECT order_id, update_id, changed_at FROM order_updates
)
GROUP BY order_id
