SELECT make_timestamp((epoch_us("timestamp") // 30000000) * 30000000) AS "timestamp",
       symbol,
       CAST(sum(trade_count) AS BIGINT) AS trades_30sec,
       count(*) AS ticks_30sec,
       round(avg(trade_count), 6) AS avg_trades_per_tick,
       CAST(sum(volume) AS BIGINT) AS volume_30sec
FROM stock_prices
GROUP BY 1, 2
