SELECT "timestamp"::TIMESTAMP AS "timestamp", symbol, seq, ingested_at::TIMESTAMP AS ingested_at,
       CAST(round((high_price + low_price + close_price) / 3, 2) AS DECIMAL(18, 2)) AS typical_price
FROM stock_prices
