SELECT DISTINCT update_id, nullif(order_status, '') AS order_status, customer_id, order_id, order_date,
       changed_at, received_at, details
FROM order_updates
