-- uses: overshoot_states
SELECT instrument, scale, count(*) AS events, count(*) - 1 AS reversals FROM events GROUP BY instrument, scale
