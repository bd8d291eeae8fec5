WITH amounts AS (
    SELECT subtotal::DOUBLE AS amount, subtotal::DOUBLE - avg(subtotal::DOUBLE) OVER () AS distance
    FROM order_items
)
SELECT count(amount) AS value_count, avg(amount) AS mean_value,
       min(amount) AS min_value, max(amount) AS max_value,
       var_pop(amount) AS population_variance, var_samp(amount) AS sample_variance,
       stddev_pop(amount) AS population_deviation, stddev_samp(amount) AS sample_deviation,
       CASE WHEN min(amount) < max(amount) THEN avg(distance ^ 3) / avg(distance ^ 2) ^ 1.5 END AS skew
FROM amounts
