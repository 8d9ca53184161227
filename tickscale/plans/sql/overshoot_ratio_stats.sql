-- uses: overshoot_states
-- with: trends = trend_segments
SELECT instrument, scale, count(ratio) AS trends, avg(ratio) AS mean_ratio, max(ratio) AS max_ratio
FROM (SELECT instrument, scale, CASE WHEN complete AND NOT initial THEN overshoot_pct / scale END AS ratio FROM trends)
GROUP BY instrument, scale
