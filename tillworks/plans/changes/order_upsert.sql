SELECT order_id, order_date, customer_id, order_status, update_id AS last_update_id,
       if(order_id IN (SELECT order_id FROM retail_orders), 'updated', 'inserted') AS row_origin
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
UNION ALL
SELECT DISTINCT order_id, order_date, customer_id, order_status, NULL, 'kept'
FROM retail_orders
ANTI JOIN order_updates USING (order_id)
