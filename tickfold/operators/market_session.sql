SELECT "timestamp"::TIMESTAMP AS "timestamp", symbol, seq, ingested_at::TIMESTAMP AS ingested_at,
       CASE WHEN dayofweek(timezone('America/New_York', "timestamp")) IN (0, 6) THEN 'weekend'
            WHEN hour(timezone('America/New_York', "timestamp")) < 9 THEN 'pre-market'
            WHEN hour(timezone('America/New_York', "timestamp")) >= 16 THEN 'after-hours'
            ELSE 'open' END AS session
FROM stock_prices
