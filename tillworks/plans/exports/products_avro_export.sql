SELECT product_id, category_id, product_name, description, price, image_url FROM products
