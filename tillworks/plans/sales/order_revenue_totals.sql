SELECT order_id, coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue,
       count(*) AS item_count
FROM order_items
GROUP BY order_id
