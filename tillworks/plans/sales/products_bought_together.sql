WITH entries AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.order_count AS orders_a, b.order_count AS orders_b
FROM entries a
JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 2
