-- uses: overshoot_states
SELECT instrument, scale, start_seq, start_time, direction, start_price, prev_ext, end_seq, ticks, final_ext,
       complete, initial, 100e0 * abs(final_ext - start_price) / start_price AS overshoot_pct
FROM (
  SELECT instrument, scale, trend,
         min(seq) AS start_seq, arg_min(time, seq) AS start_time, arg_min(direction, seq) AS direction,
         arg_min(price, seq) AS start_price, arg_min(prev_ext, seq) AS prev_ext,
         max(seq) AS end_seq, count(*) AS ticks, arg_max(ext, seq) AS final_ext,
         trend < max(trend) OVER (PARTITION BY instrument, scale) AS complete,
         trend = 1 AS initial
  FROM (
    SELECT *, sum(CASE WHEN prev_direction IS NULL OR direction <> prev_direction THEN 1 ELSE 0 END)
                OVER (PARTITION BY instrument, scale ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trend
    FROM states
  ) GROUP BY instrument, scale, trend
)
