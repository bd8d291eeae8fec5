WITH july AS (
    SELECT DISTINCT customer_id FROM retail_orders
    WHERE split_part(order_date, '-', 2) = '07' AND customer_id IS NOT NULL
), august AS (
    SELECT DISTINCT customer_id FROM retail_orders
    WHERE split_part(order_date, '-', 2) = '08' AND customer_id IS NOT NULL
)
SELECT (SELECT count(*) FROM july) AS in_july,
       (SELECT count(*) FROM august) AS in_august,
       (SELECT count(*) FROM (FROM july UNION FROM august)) AS in_either,
       (SELECT count(*) FROM (FROM july INTERSECT FROM august)) AS in_both,
       (SELECT count(*) FROM (FROM july EXCEPT FROM august)) AS july_only
