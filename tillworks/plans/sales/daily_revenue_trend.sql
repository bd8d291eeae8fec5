WITH placed AS (
    SELECT DISTINCT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
), calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM placed
), days AS (
    SELECT order_day, count(DISTINCT order_id) AS order_count,
           coalesce(sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM calendar
    LEFT JOIN placed USING (order_day)
    LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    GROUP BY order_day
)
SELECT *, (sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7_days
FROM days
