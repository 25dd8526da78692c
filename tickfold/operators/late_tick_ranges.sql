SELECT symbol, date_trunc('hour', "timestamp")::TIMESTAMP AS hour_start, count(*) AS late_ticks,
       min("timestamp")::TIMESTAMP AS earliest_timestamp, max("timestamp")::TIMESTAMP AS latest_timestamp,
       max(ingested_at)::TIMESTAMP AS last_ingested_at
FROM stock_prices
WHERE epoch_us(ingested_at) - epoch_us("timestamp") > 3600000000
GROUP BY 1, 2
