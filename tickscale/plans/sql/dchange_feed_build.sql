-- uses: decoded_feeds
SELECT instrument, scale, "offset", msg_time, direction, prev_ext, prev_direction IS NULL AS is_initial, key
FROM (SELECT *, lag(direction) OVER (PARTITION BY instrument, scale ORDER BY "offset") AS prev_direction FROM os_feed)
WHERE prev_direction IS NULL OR direction <> prev_direction
