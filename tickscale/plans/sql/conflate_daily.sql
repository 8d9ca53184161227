-- uses: overshoot_states
SELECT instrument, scale, seq, time, direction, prev_ext, ext, price, CAST(timezone('UTC', time) AS DATE) AS day
FROM states
QUALIFY row_number() OVER (PARTITION BY instrument, scale, CAST(timezone('UTC', time) AS DATE) ORDER BY seq DESC) = 1
