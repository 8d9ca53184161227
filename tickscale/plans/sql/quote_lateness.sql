-- uses: parsed_quotes
SELECT instrument, count(*) AS quotes,
       count(*) FILTER (WHERE time < max_before) AS late,
       max(CASE WHEN time < max_before THEN CAST((epoch_us(max_before) - epoch_us(time)) // 1000 AS BIGINT) END) AS max_late_ms
FROM (
  SELECT instrument, time,
         max(time) OVER (PARTITION BY instrument ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM parsed WHERE error IS NULL
) GROUP BY instrument
