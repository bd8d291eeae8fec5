WITH priced AS (
    SELECT product_id, category_id,
           CASE WHEN regexp_full_match(price, ' *[0-9]{1,9}(\.[0-9]{1,2})? *')
                THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS price
    FROM products
)
SELECT own.product_id, own.category_id, own.price,
       count(other.product_id) AS alternative_count,
       first(other.product_id ORDER BY other.price DESC, other.product_id) AS closest_id,
       max(other.price) AS closest_price
FROM priced own
LEFT JOIN priced other
    ON other.category_id = own.category_id AND other.price < own.price AND other.price * 5 >= own.price * 4
WHERE own.category_id IS NOT NULL AND own.price IS NOT NULL
GROUP BY own.product_id, own.category_id, own.price
