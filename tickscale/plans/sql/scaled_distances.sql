-- uses: overshoot_states
SELECT instrument, scale, seq, os, e_dist FROM states
