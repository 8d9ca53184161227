-- uses: overshoot_states
SELECT instrument, scale, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS reversals
FROM events WHERE NOT is_initial GROUP BY ALL
