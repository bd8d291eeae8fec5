WITH placed AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
), items AS (
    SELECT DISTINCT * FROM order_items
)
SELECT 'repeated_orders' AS check_name, count(*) - count(DISTINCT order_id) AS failure_count FROM retail_orders
UNION ALL
SELECT 'repeated_items', count(*) - count(DISTINCT item_id) FROM order_items
UNION ALL
SELECT 'order_without_customer', count(*) FROM placed WHERE customer_id IS NULL
UNION ALL
SELECT 'order_bad_date', count(*) FROM placed WHERE order_day IS NULL
UNION ALL
SELECT 'item_unknown_order', count(*) FROM items ANTI JOIN placed USING (order_id)
UNION ALL
SELECT 'item_unknown_product', count(*) FROM items ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'item_missing_number', count(*) FROM items
WHERE quantity IS NULL OR subtotal IS NULL OR product_price IS NULL
UNION ALL
SELECT 'item_wrong_subtotal', count(*) FROM items
WHERE round(subtotal::DOUBLE, 2)::DECIMAL(18, 2) <> quantity * round(product_price::DOUBLE, 2)::DECIMAL(18, 2)
