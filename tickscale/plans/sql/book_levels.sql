-- uses: parsed_quotes
SELECT kafka_partition, "offset", 'bid' AS side, CAST(i AS INTEGER) AS level,
       CASE WHEN isfinite(bid_prices[i]) THEN bid_prices[i] END AS price, bid_liq[i] AS liquidity
FROM parsed, range(1, len(bids) + 1) r(i) WHERE is_object AND bids IS NOT NULL
UNION ALL
SELECT kafka_partition, "offset", 'ask', CAST(i AS INTEGER),
       CASE WHEN isfinite(ask_prices[i]) THEN ask_prices[i] END, ask_liq[i]
FROM parsed, range(1, len(asks) + 1) r(i) WHERE is_object AND asks IS NOT NULL
