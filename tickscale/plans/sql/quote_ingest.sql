-- uses: parsed_quotes
SELECT instrument, "offset" AS seq, time, bid, ask FROM parsed WHERE error IS NULL
