SELECT item_id, abs(amount) AS magnitude, sign(amount)::INTEGER AS direction,
       floor(amount)::BIGINT AS whole_down, ceil(amount)::BIGINT AS whole_up,
       round(amount)::BIGINT AS half_up, round_even(amount::DOUBLE, 0)::BIGINT AS half_even,
       CASE WHEN amount >= 0 THEN sqrt(amount) END AS square_root, cbrt(amount) AS cube_root,
       quantity::DOUBLE * quantity AS quantity_squared, exp(-abs(quantity::DOUBLE)) AS quantity_decay,
       CASE WHEN quantity BETWEEN 0 AND 20 THEN factorial(quantity)::BIGINT END AS arrangements
FROM (SELECT item_id, quantity, round(subtotal::DOUBLE, 2)::DECIMAL(18, 2) AS amount FROM order_items)
