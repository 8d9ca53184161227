-- uses: parsed_quotes
SELECT instrument, "offset" AS seq, CAST(list_sum(bid_liq) + list_sum(ask_liq) AS DOUBLE) AS depth,
       10000e0 * (ask - bid) / ((bid + ask) / 2e0) AS spread_bp
FROM parsed WHERE error IS NULL
