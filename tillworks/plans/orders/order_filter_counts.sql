SELECT count(*) AS total_rows,
       count(*) FILTER (order_id BETWEEN 10 AND 20) AS id_10_to_20,
       count(*) FILTER (order_status LIKE '%CLOSED%') AS has_closed,
       count(*) FILTER (order_status IN ('CLOSED', 'PENDING')) AS closed_or_pending,
       count(*) FILTER (order_status LIKE 'PENDING%') AS begins_pending,
       count(*) FILTER (order_status LIKE '%COMPLETE') AS ends_complete,
       count(*) FILTER (order_date[5] = '-' AND order_date[8:10] = '-01') AS first_of_month
FROM retail_orders
