-- uses: decoded_feeds
SELECT instrument, scale, CAST(msg_time AS DATE) AS day, count(*) AS reversals
FROM (SELECT *, lag(direction) OVER (PARTITION BY instrument, scale ORDER BY "offset") AS prev_direction FROM dc_feed)
WHERE prev_direction IS NOT NULL AND direction <> prev_direction
GROUP BY instrument, scale, CAST(msg_time AS DATE)
