WITH placed AS (
    SELECT order_status, sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)) AS amount
    FROM (SELECT DISTINCT * FROM retail_orders)
    LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    GROUP BY order_id, order_status
)
SELECT order_status, count(*) AS order_count, count(*) FILTER (amount >= 500) AS large_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
FROM placed
GROUP BY order_status
