-- uses: base_trade_metrics, base_price_metrics, base_risk_metrics, base_momentum_metrics
SELECT 'base_trade_metrics' AS view_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       max("timestamp") AS latest_timestamp,
       epoch_us(TIMESTAMP '2031-03-17 00:00:00') - epoch_us(max("timestamp")) AS data_lag_us
FROM base_trade_metrics
UNION ALL
SELECT 'base_price_metrics', count(*), count(DISTINCT symbol), max("timestamp"),
       epoch_us(TIMESTAMP '2031-03-17 00:00:00') - epoch_us(max("timestamp")) FROM base_price_metrics
UNION ALL
SELECT 'base_risk_metrics', count(*), count(DISTINCT symbol), max("timestamp"),
       epoch_us(TIMESTAMP '2031-03-17 00:00:00') - epoch_us(max("timestamp")) FROM base_risk_metrics
UNION ALL
SELECT 'base_momentum_metrics', count(*), count(DISTINCT symbol), max("timestamp"),
       epoch_us(TIMESTAMP '2031-03-17 00:00:00') - epoch_us(max("timestamp")) FROM base_momentum_metrics
