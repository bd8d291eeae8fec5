SELECT DISTINCT item_id, order_id, try_cast(order_date[:10] AS DATE) AS order_day, customer_id, order_status,
       product_id, category_id, product_name, quantity, round(subtotal::DOUBLE, 2)::DECIMAL(18, 2) AS revenue,
       order_date[:7] AS order_month
FROM order_items JOIN (SELECT DISTINCT * FROM retail_orders) USING (order_id) LEFT JOIN products USING (product_id)
WHERE regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001' AND order_day IS NOT NULL
