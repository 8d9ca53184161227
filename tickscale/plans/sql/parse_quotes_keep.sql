-- uses: parsed_quotes
SELECT kafka_partition, "offset", instrument, time, bid, ask, error FROM parsed
