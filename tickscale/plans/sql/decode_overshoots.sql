-- uses: decoded_feeds
SELECT instrument, scale, "offset", msg_time, direction, prev_ext, ext, price FROM os_feed
