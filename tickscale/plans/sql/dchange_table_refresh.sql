-- uses: decoded_feeds
SELECT instrument, scale, "offset", msg_time, direction, prev_ext FROM dc_feed
QUALIFY row_number() OVER (PARTITION BY instrument, scale ORDER BY "offset" DESC) = 1
