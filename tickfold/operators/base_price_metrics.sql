SELECT make_timestamp((epoch_us("timestamp") // 10000000) * 10000000) AS "timestamp",
       symbol,
       CAST(arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS current_price,
       CAST(arg_min(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS open_price,
       CAST(max(price) AS DOUBLE) AS high_price,
       CAST(min(price) AS DOUBLE) AS low_price,
       CAST(sum(volume) AS BIGINT) AS volume_10sec,
       CAST(sum(trade_count) AS BIGINT) AS trades_10sec,
       count(*) AS tick_count,
       CAST(max(price) - min(price) AS DOUBLE) AS price_range_10sec,
       round(avg(price), 6) AS avg_price_10sec,
       round(sum(volume * price) / nullif(sum(volume), 0), 6) AS vwap_10sec
FROM stock_prices
GROUP BY 1, 2
