-- uses: decoded_feeds
SELECT instrument, scale, count(*) AS messages, arg_min(direction, "offset") AS first_direction,
       count(*) FILTER (WHERE direction = prev_direction) AS repeats,
       arg_min(direction, "offset") = 1 AND count(*) FILTER (WHERE direction = prev_direction) = 0 AS ok
FROM (SELECT *, lag(direction) OVER (PARTITION BY instrument, scale ORDER BY "offset") AS prev_direction FROM dc_feed)
GROUP BY instrument, scale
