SELECT order_id, order_date, customer_id, order_status
FROM retail_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM order_updates u
    WHERE u.order_id = o.order_id
      AND u.order_date IS NOT DISTINCT FROM o.order_date
      AND u.customer_id IS NOT DISTINCT FROM o.customer_id
      AND u.order_status IS NOT DISTINCT FROM o.order_status
)
