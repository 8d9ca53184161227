-- Distinct good messages of the two feed dumps, typed. Other statements in
-- this folder use the relations defined here: os_feed (overshoot messages)
-- and dc_feed (directional-change messages), with the series from the key.
WITH os_msgs AS (
  SELECT kafka_partition, "offset", any_value(key) AS key, any_value(value) AS value, any_value(msg_time) AS msg_time
  FROM overshoot_messages GROUP BY kafka_partition, "offset"
), dc_msgs AS (
  SELECT kafka_partition, "offset", any_value(key) AS key, any_value(value) AS value, any_value(msg_time) AS msg_time
  FROM dchange_messages GROUP BY kafka_partition, "offset"
), os_docs AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc
  FROM os_msgs
), dc_docs AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc
  FROM dc_msgs
), os_feed AS (
  SELECT CASE WHEN contains(key, '_') THEN regexp_extract(key, '^(.*)_', 1) END AS instrument,
         TRY_CAST(regexp_extract(key, '_([^_]*)$', 1) AS DOUBLE) AS scale,
         kafka_partition, "offset", msg_time,
         CAST(json_extract(doc, '$.direction') AS INTEGER) AS direction,
         CAST(json_extract(doc, '$.prevExt') AS DOUBLE) AS prev_ext,
         CAST(json_extract(doc, '$.ext') AS DOUBLE) AS ext,
         CAST(json_extract(doc, '$.price') AS DOUBLE) AS price,
         key
  FROM os_docs
  WHERE doc IS NOT NULL
    AND json_type(doc, '$.direction') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(doc, '$.direction') AS INTEGER) IN (1, -1)
    AND json_type(doc, '$.scale') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.prevExt') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.ext') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), dc_feed AS (
  SELECT CASE WHEN contains(key, '_') THEN regexp_extract(key, '^(.*)_', 1) END AS instrument,
         TRY_CAST(regexp_extract(key, '_([^_]*)$', 1) AS DOUBLE) AS scale,
         kafka_partition, "offset", msg_time,
         CAST(json_extract(doc, '$.direction') AS INTEGER) AS direction,
         CAST(json_extract(doc, '$.prevExt') AS DOUBLE) AS prev_ext,
         key
  FROM dc_docs
  WHERE doc IS NOT NULL
    AND json_type(doc, '$.direction') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(doc, '$.direction') AS INTEGER) IN (1, -1)
    AND json_type(doc, '$.scale') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.prevExt') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
