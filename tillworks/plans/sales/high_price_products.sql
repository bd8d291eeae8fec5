SELECT product_id, max(quantity) AS max_quantity, avg(price) AS avg_price
FROM (SELECT product_id, quantity, round(product_price::DOUBLE, 2)::DECIMAL(18, 2) AS price FROM order_items)
GROUP BY product_id
HAVING sum(price) > 200 * count(price)
