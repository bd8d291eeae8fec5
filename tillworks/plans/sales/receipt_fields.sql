WITH items AS (
    SELECT item_id, lpad(item_id::VARCHAR, 20, '0') AS item_code, quantity,
           round(subtotal::DOUBLE, 2) AS amount, round(product_price::DOUBLE, 2)::DECIMAL(18, 2) AS price
    FROM order_items
)
SELECT item_id, item_code,
       repeat('*', 16) || right(item_code, 4) AS masked_code,
       rpad(quantity::VARCHAR, 6, '.') AS quantity_field,
       if(amount < 0, '-', '') || format('{:,}', trunc(abs(amount))::BIGINT)
           || right(amount::DECIMAL(18, 2)::VARCHAR, 3) AS amount_text,
       format('{:,}', round_even(amount, 0)::BIGINT) AS whole_text,
       quantity || ' items at ' || price AS line_text
FROM items
