SELECT row_number() OVER (ORDER BY order_status NULLS FIRST, customer_id DESC NULLS LAST, order_id)
           AS sort_position,
       order_id, order_date, customer_id, order_status
FROM retail_orders
