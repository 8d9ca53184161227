-- uses: overshoot_states
SELECT s.instrument, s.scale, s.seq, e.seq AS dc_seq, e.direction, e.prev_ext
FROM (
  SELECT instrument, scale, seq,
         max(CASE WHEN prev_direction IS NULL OR direction <> prev_direction THEN seq END)
           OVER (PARTITION BY instrument, scale ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dc
  FROM states
) s JOIN events e ON e.instrument = s.instrument AND e.scale = s.scale AND e.seq = s.dc
