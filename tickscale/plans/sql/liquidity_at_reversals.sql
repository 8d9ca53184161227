-- Reads the good quotes as tick_history, and their books (quote_books) as books.
-- uses: overshoot_states
, overall AS (
  SELECT instrument, count(*) AS quotes, avg(depth) AS mean_depth, avg(spread_bp) AS mean_spread_bp FROM books GROUP BY instrument
), reversed AS (
  SELECT instrument, scale, count(*) AS n, avg(depth) AS reversal_depth, avg(spread_bp) AS reversal_spread_bp
  FROM events JOIN books USING (instrument, seq) WHERE NOT is_initial GROUP BY instrument, scale
)
SELECT instrument, scale, quotes, mean_depth, mean_spread_bp, coalesce(n, 0) AS reversals, reversal_depth, reversal_spread_bp
FROM overall CROSS JOIN ladder LEFT JOIN reversed USING (instrument, scale)
