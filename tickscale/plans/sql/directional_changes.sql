-- uses: overshoot_states
SELECT instrument, scale, seq, time, direction, prev_ext, is_initial FROM events
