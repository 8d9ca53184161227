SELECT DISTINCT instrument, seq, time, bid, ask, (bid + ask) / 2e0 AS mid FROM tick_history
