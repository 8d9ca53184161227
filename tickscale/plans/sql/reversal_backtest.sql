-- uses: overshoot_states
, openings AS (
  SELECT e.*, v.bid, v.ask, v.mid,
         lead(e.seq) OVER w AS close_seq, lead(v.bid) OVER w AS close_bid, lead(v.ask) OVER w AS close_ask
  FROM events e JOIN valid v USING (instrument, seq)
  WINDOW w AS (PARTITION BY e.instrument, e.scale ORDER BY e.seq)
), trades AS (
  SELECT instrument, scale, seq,
         100e0 * CASE WHEN direction = 1 THEN close_bid - ask ELSE bid - close_ask END / mid AS pnl
  FROM openings WHERE NOT is_initial AND close_seq IS NOT NULL
), totals AS (
  SELECT *, sum(pnl) OVER (PARTITION BY instrument, scale ORDER BY seq) AS running FROM trades
), falls AS (
  SELECT *, greatest(0e0, max(running) OVER (PARTITION BY instrument, scale ORDER BY seq)) - running AS fall FROM totals
)
SELECT s.instrument, s.scale, count(f.pnl) AS trades, count(*) FILTER (f.pnl > 0) AS wins, sum(f.pnl) AS total_pct,
       min(f.pnl) AS worst_pct, max(f.fall) AS max_drawdown_pct
FROM (SELECT DISTINCT instrument, scale FROM events) s LEFT JOIN falls f USING (instrument, scale)
GROUP BY s.instrument, s.scale
