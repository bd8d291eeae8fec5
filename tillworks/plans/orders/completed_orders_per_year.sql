SELECT left(order_date, 4) AS order_year, count(*) AS order_count
FROM retail_orders
WHERE order_status = 'COMPLETE'
GROUP BY order_year
