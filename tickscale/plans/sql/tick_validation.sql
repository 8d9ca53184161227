SELECT instrument, seq, count(*) AS copies,
       any_value(CASE WHEN bid IS NULL OR ask IS NULL THEN 'null_price'
                      WHEN NOT isfinite((bid + ask) / 2e0) THEN 'not_finite'
                      WHEN (bid + ask) / 2e0 <= 0e0 THEN 'not_positive' END) AS reason
FROM tick_history GROUP BY instrument, seq
