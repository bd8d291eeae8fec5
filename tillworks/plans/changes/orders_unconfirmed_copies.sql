SELECT order_id, order_date, customer_id, order_status FROM retail_orders
EXCEPT ALL
SELECT order_id, order_date, customer_id, order_status FROM order_updates
