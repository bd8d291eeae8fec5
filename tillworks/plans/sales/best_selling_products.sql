WITH sold AS (
    SELECT product_id, sum(round(subtotal::DOUBLE, 2)::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue,
           category_id, product_name
    FROM order_items
    JOIN products USING (product_id)
    GROUP BY product_id, category_id, product_name
)
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id))::INTEGER AS sort_position, *
FROM sold
QUALIFY sort_position <= 5
