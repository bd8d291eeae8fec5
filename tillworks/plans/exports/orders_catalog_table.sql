WITH stages AS (
    SELECT 'created' AS load_stage, * FROM retail_orders WHERE order_date IS NULL OR order_date < '2025'
    UNION ALL
    SELECT 'appended', * FROM retail_orders
    UNION ALL
    SELECT DISTINCT 'replaced', * FROM retail_orders
)
SELECT load_stage, nullif(order_status, '') AS order_status, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count
FROM stages
GROUP BY 1, 2
