SELECT category_id, count(*) AS pair_count,
       covar_pop(quantity, product_price) AS population_covariance,
       covar_samp(quantity, product_price) AS sample_covariance,
       CASE WHEN count(DISTINCT quantity) > 1 AND count(DISTINCT product_price) > 1
            THEN corr(quantity, product_price) END AS correlation
FROM order_items
LEFT JOIN products USING (product_id)
WHERE quantity IS NOT NULL AND product_price IS NOT NULL
GROUP BY category_id
