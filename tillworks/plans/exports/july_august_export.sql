SELECT unnest(['text', 'sequence']) AS output_kind, concat(customer_id) AS customer_key,
       concat(order_id, ',', order_date, ',', customer_id, ',', order_status) AS order_line
FROM (SELECT DISTINCT * FROM retail_orders)
WHERE split_part(order_date, '-', 2) IN ('07', '08')
