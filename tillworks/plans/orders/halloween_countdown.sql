WITH days AS (
    SELECT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
)
SELECT order_id,
       make_date(year(order_day), 10, 31) AS halloween,
       (make_date(year(order_day), 10, 31) - order_day)::INTEGER AS days_left,
       round(10 - month(order_day) + if(order_day = last_day(order_day), 0, (31 - day(order_day)) / 31), 8)
           AS months_left,
       order_day + 10 AS ten_days_later,
       order_day - 10 AS ten_days_earlier,
       (order_day + INTERVAL 1 MONTH)::DATE AS month_later,
       (order_day - INTERVAL 1 MONTH)::DATE AS month_earlier,
       make_date(year(order_day), 1, 1) AS year_start,
       make_date(year(order_day), month(order_day), 1) AS month_start,
       printf('%04d/%02d', year(order_day), month(order_day)) AS year_month
FROM days
