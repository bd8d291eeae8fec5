SELECT order_status, count(*) AS order_count,
       row_number() OVER (ORDER BY count(*) DESC, order_status NULLS FIRST) AS sort_position
FROM retail_orders
GROUP BY order_status
