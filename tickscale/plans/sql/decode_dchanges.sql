-- uses: decoded_feeds
SELECT instrument, scale, "offset", msg_time, direction, prev_ext FROM dc_feed
