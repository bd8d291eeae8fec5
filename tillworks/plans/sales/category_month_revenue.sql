WITH days AS (
    SELECT DISTINCT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
    WHERE order_status = 'COMPLETE'
), completed AS (
    SELECT order_id, date_trunc('month', order_day)::DATE AS order_month FROM days WHERE order_day IS NOT NULL
), sales AS (
    SELECT category_id, order_month, sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM order_items)
    JOIN completed USING (order_id)
    JOIN products USING (product_id)
    GROUP BY category_id, order_month
), grid AS (
    SELECT category_id, unnest((SELECT list(DISTINCT order_month) FROM completed)) AS order_month
    FROM (SELECT DISTINCT category_id FROM products WHERE category_id IS NOT NULL)
), cells AS (
    SELECT category_id, order_month, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue
    FROM grid
    LEFT JOIN sales USING (category_id, order_month)
)
SELECT *,
       (revenue - lag(revenue) OVER (PARTITION BY category_id ORDER BY order_month))::DECIMAL(18, 2)
           AS revenue_change,
       rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS month_rank
FROM cells
