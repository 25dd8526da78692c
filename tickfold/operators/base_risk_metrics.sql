SELECT make_timestamp((epoch_us("timestamp") // 20000000) * 20000000) AS "timestamp",
       symbol,
       CAST(arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS current_price,
       round(avg(price), 6) AS avg_price_20sec,
       round(stddev_samp(price), 6) AS price_stddev_20sec,
       CAST(max(price) AS DOUBLE) AS high_20sec,
       CAST(min(price) AS DOUBLE) AS low_20sec,
       count(*) AS price_updates_20sec,
       CAST(sum(volume) AS BIGINT) AS volume_20sec,
       round((max(price) - min(price)) * 100 * count(*) / nullif(sum(price), 0), 6) AS volatility_pct_20sec,
       round(sum(volume * price) / nullif(sum(volume), 0), 6) AS vwap_20sec
FROM stock_prices
GROUP BY 1, 2
