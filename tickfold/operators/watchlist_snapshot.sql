SELECT w.symbol, w.position, t.last_timestamp, t.last_price, t.day_open,
       CASE WHEN t.last_timestamp IS NULL THEN NULL
            WHEN t.day_open > 0 THEN round((t.last_price - t.day_open) * 100 / t.day_open, 6) ELSE 0 END AS change_pct,
       coalesce(t.tick_count, 0) AS tick_count
FROM (SELECT symbol, min(position) AS position FROM watchlist WHERE list_name = 'default' GROUP BY symbol) w
LEFT JOIN (
  SELECT s.symbol, s.last_timestamp, s.last_price, s.tick_count,
         (SELECT CAST(arg_min(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE)
          FROM stock_prices p
          WHERE p.symbol = s.symbol AND CAST(p."timestamp" AS DATE) = CAST(s.last_timestamp AS DATE)) AS day_open
  FROM (
    SELECT symbol,
           arg_max("timestamp", {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price})::TIMESTAMP AS last_timestamp,
           CAST(arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS DOUBLE) AS last_price,
           count(*) AS tick_count
    FROM stock_prices GROUP BY symbol
  ) s
) t ON t.symbol = w.symbol
