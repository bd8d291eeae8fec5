WITH records AS (
    SELECT order_id, struct_pack(order_date, customer_id, order_status) AS order_row FROM retail_orders
    UNION ALL BY NAME
    SELECT order_id, item_id, struct_pack(item_id, product_id, quantity, subtotal, product_price) AS item_row
    FROM order_items
    WHERE order_id IS NOT NULL
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY item_id NULLS FIRST) + 99) // 100 AS page_no
    FROM records
)
SELECT order_id, page_no,
       coalesce(list(order_row) FILTER (item_id IS NULL), []) AS order_rows,
       coalesce(list(item_row ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_rows
FROM paged
GROUP BY order_id, page_no
