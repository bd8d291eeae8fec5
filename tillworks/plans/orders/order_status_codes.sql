SELECT order_id, order_status, lower(order_status) AS status_lower,
       CASE order_status WHEN 'CLOSED' THEN 'CL' WHEN 'COMPLETE' THEN 'CO' ELSE 'other' END AS status_code
FROM retail_orders
