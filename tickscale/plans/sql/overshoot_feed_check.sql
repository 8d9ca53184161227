-- uses: decoded_feeds
SELECT instrument, scale, count(*) AS messages,
       count(*) FILTER (WHERE direction * (ext - prev_ext) <= 0e0) AS bad_trend,
       count(*) FILTER (WHERE direction = p_direction AND prev_ext = p_prev_ext AND ext = p_ext AND price = p_price) AS unchanged,
       count(*) FILTER (WHERE direction * (ext - prev_ext) <= 0e0) = 0
         AND count(*) FILTER (WHERE direction = p_direction AND prev_ext = p_prev_ext AND ext = p_ext AND price = p_price) = 0 AS ok
FROM (
  SELECT *, lag(direction) OVER w AS p_direction, lag(prev_ext) OVER w AS p_prev_ext,
         lag(ext) OVER w AS p_ext, lag(price) OVER w AS p_price
  FROM os_feed WINDOW w AS (PARTITION BY instrument, scale ORDER BY "offset")
) GROUP BY instrument, scale
