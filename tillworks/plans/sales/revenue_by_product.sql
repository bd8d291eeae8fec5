SELECT product_id, sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
FROM order_items
GROUP BY product_id
