-- Live overshoot states of every default series of the tick history, as a
-- recursive CTE over row numbers (one step per tick of the longest series).
-- Other statements in this folder are written against the relations defined
-- here: valid (distinct valid ticks), numbered, states (every state with the
-- previous state's fields) and events.
WITH RECURSIVE ladder AS (
  SELECT scale FROM scale_sets WHERE ladder = 'default' AND scale IS NOT NULL
), valid AS (
  SELECT DISTINCT instrument, seq, time, bid, ask, (bid + ask) / 2e0 AS mid
  FROM tick_history
  WHERE bid IS NOT NULL AND ask IS NOT NULL
    AND isfinite((bid + ask) / 2e0) AND (bid + ask) / 2e0 > 0e0
), numbered AS (
  SELECT v.instrument, l.scale, v.seq, v.time, v.mid,
         row_number() OVER (PARTITION BY v.instrument, l.scale ORDER BY v.seq) AS rn
  FROM valid v CROSS JOIN ladder l
), scan AS (
  SELECT instrument, scale, rn, seq, time, mid,
         1 AS direction, mid * (1e0 - 1e0 / 100e0) AS prev_ext, mid AS ext,
         CAST(NULL AS DOUBLE) AS os, CAST(NULL AS DOUBLE) AS e_dist
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.instrument, n.scale, n.rn, n.seq, n.time, n.mid,
         CASE WHEN r.os * r.e_dist < 0e0 AND abs(r.e_dist) > 1e0 THEN -s.direction ELSE s.direction END,
         CASE WHEN r.os * r.e_dist < 0e0 AND abs(r.e_dist) > 1e0 THEN s.ext ELSE s.prev_ext END,
         CASE WHEN r.os * r.e_dist < 0e0 AND abs(r.e_dist) > 1e0 THEN n.mid
              WHEN (n.mid - s.ext) * s.direction >= 1e-8 THEN n.mid
              ELSE s.ext END,
         r.os, r.e_dist
  FROM scan s
  JOIN numbered n ON n.instrument = s.instrument AND n.scale = s.scale AND n.rn = s.rn + 1
  CROSS JOIN LATERAL (
    SELECT 100e0 * (n.mid - s.prev_ext) / s.prev_ext / n.scale AS os,
           100e0 * (n.mid - s.ext) / s.ext / n.scale AS e_dist
  ) r
), states AS (
  SELECT instrument, scale, seq, time, direction, prev_ext, ext, mid AS price, rn, os, e_dist,
         lag(direction) OVER w AS prev_direction,
         lag(prev_ext) OVER w AS prev_prev_ext,
         lag(ext) OVER w AS prev_ext_value,
         lag(mid) OVER w AS prev_price
  FROM scan
  WINDOW w AS (PARTITION BY instrument, scale ORDER BY seq)
), events AS (
  SELECT instrument, scale, seq, time, direction, prev_ext, rn = 1 AS is_initial
  FROM states
  WHERE prev_direction IS NULL OR direction <> prev_direction
)
