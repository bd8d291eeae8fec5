SELECT product_id, category_id, product_name, price
FROM products
WHERE product_id IN (SELECT product_id FROM order_items)
