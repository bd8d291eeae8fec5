SELECT update_id, nullif(order_status, '') AS order_status, customer_id, order_id,
       nullif(order_date, '') AS order_date, changed_at, received_at, nullif(details, '') AS details
FROM order_updates
