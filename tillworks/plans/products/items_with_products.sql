SELECT item_id, i.product_id, subtotal, p.product_id IS NOT NULL AS in_catalog, category_id, product_name
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
