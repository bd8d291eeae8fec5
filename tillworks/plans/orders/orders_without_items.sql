SELECT order_id, order_date, customer_id, order_status
FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
