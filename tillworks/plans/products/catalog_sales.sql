SELECT product_id, category_id, count(item_id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM products
LEFT JOIN order_items USING (product_id)
GROUP BY product_id, category_id
