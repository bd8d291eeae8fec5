SELECT order_id, customer_id, item_id, subtotal FROM retail_orders JOIN order_items USING (order_id)
