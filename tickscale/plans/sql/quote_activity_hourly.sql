-- uses: parsed_quotes
SELECT key, date_trunc('hour', msg_time) AS hour,
       count(*) FILTER (WHERE error IS NULL) AS good,
       count(*) FILTER (WHERE error IS NOT NULL AND is_object AND msg_type = 'HEARTBEAT') AS heartbeats,
       count(*) FILTER (WHERE error IS NOT NULL AND NOT (is_object AND coalesce(msg_type = 'HEARTBEAT', false))) AS other_bad
FROM parsed GROUP BY key, date_trunc('hour', msg_time)
