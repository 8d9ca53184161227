-- uses: parsed_quotes
SELECT kafka_partition, "offset", key, value, msg_time, copies FROM msgs
