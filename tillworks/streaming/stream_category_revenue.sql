SELECT category_id, count(*) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM order_items
LEFT JOIN products USING (product_id)
GROUP BY category_id
