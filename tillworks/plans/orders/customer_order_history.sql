WITH placed AS (
    SELECT DISTINCT order_id, customer_id, order_status,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue,
       min(order_day) AS first_day,
       first(order_status ORDER BY order_day, order_id) FILTER (order_day IS NOT NULL) AS first_status,
       max(order_day) AS last_day,
       last(order_status ORDER BY order_day, order_id) FILTER (order_day IS NOT NULL) AS last_status
FROM placed
LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
GROUP BY customer_id
