-- uses: overshoot_states
SELECT c.instrument, c.scale, coalesce(r.reversals, 0) AS reversals, coalesce(r.gaps, 0) AS gaps,
       r.mean_gap_s, r.min_gap_s, r.max_gap_s
FROM (SELECT DISTINCT instrument, scale FROM events) c
LEFT JOIN (
  SELECT instrument, scale, count(*) AS reversals, count(gap) AS gaps,
         avg(gap) AS mean_gap_s, min(gap) AS min_gap_s, max(gap) AS max_gap_s
  FROM (
    SELECT instrument, scale,
           (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY instrument, scale ORDER BY seq))) / 1e6 AS gap
    FROM events WHERE NOT is_initial
  ) GROUP BY instrument, scale
) r USING (instrument, scale)
