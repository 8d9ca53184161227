-- uses: parsed_quotes
SELECT kafka_partition, "offset", time_text, time FROM parsed WHERE is_object
