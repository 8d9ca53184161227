-- Distinct quote messages, parsed and checked. Other statements in this
-- folder use the relations defined here: msgs (one row per message with its
-- copies) and parsed (instrument, time, first-level bid and ask, error).
WITH msgs AS (
  SELECT kafka_partition, "offset", any_value(key) AS key, any_value(value) AS value,
         any_value(msg_time) AS msg_time, count(*) AS copies
  FROM quote_messages GROUP BY kafka_partition, "offset"
), docs AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc
  FROM msgs
), fields AS (
  SELECT *,
         doc IS NOT NULL AS is_object,
         json_extract_string(doc, '$.type') AS msg_type,
         CASE WHEN json_type(doc, '$.time') = 'VARCHAR' THEN json_extract_string(doc, '$.time') END AS time_text,
         CASE WHEN json_type(doc, '$.bids') = 'ARRAY' THEN CAST(json_extract(doc, '$.bids[*]') AS JSON[]) END AS bids,
         CASE WHEN json_type(doc, '$.asks') = 'ARRAY' THEN CAST(json_extract(doc, '$.asks[*]') AS JSON[]) END AS asks
  FROM docs
), typed AS (
  SELECT *,
         list_transform(bids, lambda l: CASE WHEN json_type(l, '$.price') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                                        THEN TRY_CAST(json_extract_string(l, '$.price') AS DOUBLE) END) AS bid_prices,
         list_transform(asks, lambda l: CASE WHEN json_type(l, '$.price') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                                        THEN TRY_CAST(json_extract_string(l, '$.price') AS DOUBLE) END) AS ask_prices,
         list_transform(bids, lambda l: CASE WHEN json_type(l, '$.liquidity') IN ('BIGINT', 'UBIGINT')
                                        THEN TRY_CAST(json_extract_string(l, '$.liquidity') AS BIGINT) END) AS bid_liq,
         list_transform(asks, lambda l: CASE WHEN json_type(l, '$.liquidity') IN ('BIGINT', 'UBIGINT')
                                        THEN TRY_CAST(json_extract_string(l, '$.liquidity') AS BIGINT) END) AS ask_liq,
         CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
              THEN TRY_CAST(replace(substr(time_text, 1, 19), 'T', ' ') AS TIMESTAMP)
                   + to_milliseconds(CAST(rpad(substr(regexp_extract(time_text, '\.(\d{1,9})Z$', 1), 1, 3), 3, '0') AS BIGINT))
         END AS time
  FROM fields
), priced AS (
  SELECT *,
         CASE WHEN isfinite(bid_prices[1]) THEN bid_prices[1] END AS bid,
         CASE WHEN isfinite(ask_prices[1]) THEN ask_prices[1] END AS ask,
         coalesce(list_bool_and(list_transform(list_zip(bid_prices, bid_liq), lambda z: coalesce(isfinite(z[1]) AND z[2] IS NOT NULL, false))), true)
         AND coalesce(list_bool_and(list_transform(list_zip(ask_prices, ask_liq), lambda z: coalesce(isfinite(z[1]) AND z[2] IS NOT NULL, false))), true) AS levels_ok
  FROM typed
), parsed AS (
  SELECT kafka_partition, "offset", key, value, msg_time, copies, is_object, msg_type, time_text, time,
         bids, asks, bid_prices, ask_prices, bid_liq, ask_liq, bid, ask, key AS instrument,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN NOT is_object THEN 'bad_json'
              WHEN time_text IS NULL OR bids IS NULL OR asks IS NULL THEN 'missing_field'
              WHEN len(bids) = 0 OR len(asks) = 0 THEN 'empty_book'
              WHEN NOT levels_ok THEN 'bad_level'
              WHEN time IS NULL THEN 'bad_time'
              WHEN NOT coalesce((bid + ask) / 2e0 > 0e0, false) THEN 'bad_mid'
         END AS error
  FROM priced
)
