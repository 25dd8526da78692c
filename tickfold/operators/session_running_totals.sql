SELECT "timestamp"::TIMESTAMP AS "timestamp", symbol, seq, ingested_at::TIMESTAMP AS ingested_at,
       max(price) OVER w AS day_high,
       min(price) OVER w AS day_low,
       CAST(sum(volume) OVER w AS BIGINT) AS day_volume,
       CAST(sum(trade_count) OVER w AS BIGINT) AS day_trades
FROM stock_prices
WINDOW w AS (PARTITION BY symbol, CAST("timestamp" AS DATE)
             ORDER BY "timestamp", seq, ingested_at, price, volume, trade_count
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
