SELECT ladder, count(*) AS n_values,
       count(*) FILTER (WHERE scale IS NULL) AS n_null,
       count(*) FILTER (WHERE scale IS NOT NULL AND NOT (isfinite(scale) AND scale > 0e0 AND scale < 100e0)) AS n_out_of_range,
       count(*) FILTER (WHERE isfinite(scale) AND scale > 0e0 AND scale < 100e0 AND position > first_position) AS n_repeated,
       count(*) FILTER (WHERE scale IS NULL) = 0
         AND count(*) FILTER (WHERE scale IS NOT NULL AND NOT (isfinite(scale) AND scale > 0e0 AND scale < 100e0)) = 0
         AND count(*) FILTER (WHERE isfinite(scale) AND scale > 0e0 AND scale < 100e0 AND position > first_position) = 0 AS valid
FROM (SELECT *, min(position) OVER (PARTITION BY ladder, scale) AS first_position FROM scale_sets)
GROUP BY ladder
