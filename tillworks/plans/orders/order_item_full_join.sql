SELECT coalesce(o.order_id, i.order_id) AS order_id, customer_id, order_status, item_id, subtotal,
       CASE WHEN o.order_id IS NULL THEN 'item_only' WHEN i.order_id IS NULL THEN 'order_only' ELSE 'both' END
           AS match_kind
FROM retail_orders o
FULL JOIN order_items i ON o.order_id = i.order_id
