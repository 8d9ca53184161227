-- uses: parsed_quotes
SELECT kafka_partition, "offset", bid, ask, (bid + ask) / 2e0 AS mid FROM parsed WHERE is_object
