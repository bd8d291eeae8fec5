WITH dated AS (
    SELECT customer_id, date_trunc('month', try_cast(order_date[:10] AS DATE))::DATE AS order_month
    FROM retail_orders
    WHERE regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
), busy AS (
    SELECT order_month, list(DISTINCT customer_id) AS customers
    FROM dated WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY order_month
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM busy
), months AS (
    SELECT order_month, coalesce(customers, []) AS customers FROM calendar LEFT JOIN busy USING (order_month)
)
SELECT own.order_month, len(own.customers) AS customer_count,
       len(list_intersect(own.customers, coalesce(earlier.customers, []))) AS kept,
       customer_count - kept AS gained, coalesce(len(earlier.customers), 0) - kept AS lost
FROM months own LEFT JOIN months earlier ON earlier.order_month + INTERVAL 1 MONTH = own.order_month
