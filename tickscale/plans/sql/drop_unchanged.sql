-- uses: overshoot_states
SELECT instrument, scale, seq, time, direction, prev_ext, ext, price FROM states
WHERE prev_direction IS NULL OR direction <> prev_direction OR prev_ext <> prev_prev_ext
   OR ext <> prev_ext_value OR price <> prev_price
