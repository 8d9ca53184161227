-- uses: overshoot_states
SELECT v.instrument, l.scale, v.seq, v.time, v.bid, v.ask, v.mid FROM valid v CROSS JOIN ladder l
