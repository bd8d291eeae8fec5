SELECT 'export' AS origin, order_id, order_date, customer_id, order_status FROM retail_orders
UNION ALL
SELECT 'update', order_id, order_date, customer_id, order_status FROM order_updates
