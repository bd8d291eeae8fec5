WITH order_lists AS (
    SELECT order_id, list(struct_pack(order_date, customer_id, order_status)) AS order_rows
    FROM retail_orders
    GROUP BY order_id
), item_lists AS (
    SELECT order_id,
           list(struct_pack(item_id, product_id, quantity, subtotal, product_price) ORDER BY item_id) AS item_rows
    FROM order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, coalesce(order_rows, []) AS order_rows, coalesce(item_rows, []) AS item_rows
FROM order_lists
FULL JOIN item_lists USING (order_id)
