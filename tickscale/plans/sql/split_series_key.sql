-- Instrument and scale of every distinct key of the overshoot feed, split at the last underscore.
SELECT key, CASE WHEN contains(key, '_') THEN regexp_extract(key, '^(.*)_', 1) END AS instrument,
       CASE WHEN contains(key, '_') THEN TRY_CAST(regexp_extract(key, '_([^_]*)$', 1) AS DOUBLE) END AS scale
FROM (SELECT DISTINCT key FROM overshoot_messages)
