SELECT update_id, order_status, customer_id, order_id, order_date, changed_at, received_at, details
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
