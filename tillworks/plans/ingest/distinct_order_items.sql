SELECT DISTINCT item_id, order_id, product_id, quantity, subtotal, product_price FROM order_items
