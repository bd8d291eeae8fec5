SELECT product_id, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(product_price) AS min_price, avg(product_price) AS avg_price,
       count(DISTINCT order_id) AS order_count, sum(DISTINCT quantity)::BIGINT AS distinct_quantity_sum
FROM order_items
GROUP BY product_id
