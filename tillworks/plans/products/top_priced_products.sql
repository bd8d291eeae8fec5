WITH priced AS (
    SELECT product_id, category_id, product_name,
           CASE WHEN regexp_full_match(price, ' *[0-9]{1,9}(\.[0-9]{1,2})? *')
                THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS price
    FROM products
)
SELECT (row_number() OVER (ORDER BY price DESC, product_id))::INTEGER AS sort_position, *
FROM priced
WHERE price IS NOT NULL
QUALIFY sort_position <= 5
