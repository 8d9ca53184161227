-- uses: overshoot_states
-- with: counts = reversal_counts
SELECT instrument, count(*) FILTER (WHERE reversals > 0) AS n_scales,
       CASE WHEN count(*) FILTER (WHERE reversals > 0) >= 2 THEN
         regr_slope(CASE WHEN reversals > 0 THEN ln(reversals) END, CASE WHEN reversals > 0 THEN ln(scale) END) END AS slope,
       CASE WHEN count(*) FILTER (WHERE reversals > 0) >= 2 THEN
         regr_intercept(CASE WHEN reversals > 0 THEN ln(reversals) END, CASE WHEN reversals > 0 THEN ln(scale) END) END AS intercept
FROM counts GROUP BY instrument
