WITH days AS (
    SELECT order_id,
           CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
                THEN TRY_CAST(left(order_date, 10) AS DATE) END AS order_day
    FROM retail_orders
)
SELECT order_id, order_day,
       year(order_day)::INTEGER AS order_year,
       quarter(order_day)::INTEGER AS order_quarter,
       month(order_day)::INTEGER AS order_month,
       day(order_day)::INTEGER AS day_of_month,
       dayofyear(order_day)::INTEGER AS day_of_year,
       (dayofweek(order_day) + 1)::INTEGER AS day_of_week,
       week(order_day)::INTEGER AS iso_week,
       order_day + ((10 - dayofweek(order_day)) % 7 + 1)::INTEGER AS next_thursday,
       last_day(order_day) AS month_end
FROM days
