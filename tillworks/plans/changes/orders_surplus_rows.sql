WITH surplus AS (
    SELECT order_id, order_date, customer_id, order_status, count(*) AS surplus_copies
    FROM (
        SELECT order_id, order_date, customer_id, order_status FROM retail_orders
        EXCEPT ALL
        SELECT order_id, order_date, customer_id, order_status FROM order_updates
    )
    GROUP BY ALL
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM order_updates u
    WHERE u.order_id = s.order_id
      AND u.order_date IS NOT DISTINCT FROM s.order_date
      AND u.customer_id IS NOT DISTINCT FROM s.customer_id
      AND u.order_status IS NOT DISTINCT FROM s.order_status
) AS absent_from_updates
FROM surplus s
