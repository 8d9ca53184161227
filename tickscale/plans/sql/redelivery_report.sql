-- Rows, distinct offsets, repeats and conflicting offsets per topic partition of the three dumps.
SELECT topic, kafka_partition, sum(n) AS rows, count(*) AS messages, sum(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE variants > 1) AS conflicts
FROM (
  SELECT topic, kafka_partition, "offset", count(*) AS n,
         count(DISTINCT (coalesce(key, '<null>'), coalesce(value, '<null>'), msg_time)) AS variants
  FROM (SELECT * FROM quote_messages UNION ALL SELECT * FROM overshoot_messages UNION ALL SELECT * FROM dchange_messages)
  GROUP BY topic, kafka_partition, "offset"
) GROUP BY topic, kafka_partition
