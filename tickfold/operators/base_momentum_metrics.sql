SELECT make_timestamp((epoch_us("timestamp") // 15000000) * 15000000) AS "timestamp",
       symbol,
       CAST(arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS current_price,
       CAST(arg_min(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS period_open,
       CAST(max(price) AS DOUBLE) AS high_15sec,
       CAST(min(price) AS DOUBLE) AS low_15sec,
       CAST(sum(volume) AS BIGINT) AS volume_15sec,
       CAST(sum(trade_count) AS BIGINT) AS trades_15sec,
       count(*) AS tick_count_15sec,
       round(avg(volume), 6) AS avg_volume_per_trade,
       count(DISTINCT price) AS unique_prices,
       CAST(max(price) - min(price) AS DOUBLE) AS price_spread
FROM stock_prices
GROUP BY 1, 2
