SELECT check_id,
       label1 = label2 AS labels_equal,
       label1 IS NOT DISTINCT FROM label2 AS labels_same,
       weight1 IS NULL AS weight_is_null,
       coalesce(isnan(weight1), false) AS weight_is_nan,
       if(weight_is_nan, weight2, weight1) AS nan_fallback,
       if(weight_is_null, weight2, weight1) AS null_fallback
FROM parcel_checks
