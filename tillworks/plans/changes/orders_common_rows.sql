SELECT order_id, order_date, customer_id, order_status, count(*) AS common_copies
FROM (
    SELECT order_id, order_date, customer_id, order_status FROM retail_orders
    INTERSECT ALL
    SELECT order_id, order_date, customer_id, order_status FROM order_updates
)
GROUP BY ALL
