SELECT (row_number() OVER (ORDER BY customer_id, order_status NULLS FIRST, order_id))::INTEGER AS sort_position,
       order_id, order_date, customer_id, order_status
FROM retail_orders
WHERE customer_id IS NOT NULL
QUALIFY sort_position <= 7
