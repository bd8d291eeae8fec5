SELECT order_id,
       coalesce(max(subtotal) FILTER (subtotal >= 0), 0) AS max_subtotal,
       first(item_id ORDER BY subtotal DESC, item_id DESC) FILTER (subtotal >= 0) AS top_item_id
FROM order_items
GROUP BY order_id
