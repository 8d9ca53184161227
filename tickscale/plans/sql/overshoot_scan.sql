-- uses: overshoot_states
SELECT instrument, scale, seq, time, direction, prev_ext, ext, price FROM states
