-- uses: overshoot_states
SELECT instrument, scale, seq, time, direction, prev_ext, ext, price FROM states
QUALIFY row_number() OVER (PARTITION BY instrument, scale ORDER BY seq DESC) = 1
