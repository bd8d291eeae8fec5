SELECT order_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold, max(subtotal) AS max_subtotal,
       (sum(units_sold) OVER (ORDER BY order_id))::BIGINT AS range_units,
       max(max_subtotal) OVER (ORDER BY order_id) AS range_max_subtotal
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
