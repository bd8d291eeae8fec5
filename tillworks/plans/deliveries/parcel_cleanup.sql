WITH readings AS (
    SELECT check_id, day_abbrev,
           [CASE WHEN label NOT IN ('', 'N/A') THEN label END FOR label IN [label1, label2]] AS lanes,
           [CASE WHEN weight <> -1 AND NOT isnan(weight) THEN weight END FOR weight IN [weight1, weight2]] AS weights
    FROM parcel_checks
)
SELECT check_id, day_abbrev,
       coalesce(lanes[1], 'unknown') AS label1, coalesce(lanes[2], 'unknown') AS label2,
       coalesce(weights[1], 0) AS weight1, coalesce(weights[2], 0) AS weight2,
       (4 - list_count(lanes) - list_count(weights))::INTEGER AS filled_count
FROM readings
WHERE filled_count <= 2
