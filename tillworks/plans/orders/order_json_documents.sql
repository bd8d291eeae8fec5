WITH item_lists AS (
    SELECT order_id,
           string_agg('{' || concat_ws(',',
                                       '"item_id":' || item_id,
                                       '"product_id":' || product_id,
                                       '"quantity":' || quantity,
                                       '"subtotal":' || round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)) || '}',
                      ',' ORDER BY item_id) AS items
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
)
SELECT order_id,
       '{' || concat_ws(',',
                        '"order_id":' || order_id,
                        '"order_date":' || to_json(order_date),
                        '"customer_id":' || customer_id,
                        '"order_status":' || to_json(order_status),
                        '"items":[' || coalesce(items, '') || ']') || '}' AS document
FROM (SELECT DISTINCT * FROM retail_orders)
LEFT JOIN item_lists USING (order_id)
