-- uses: clean_tick_table
SELECT trend_strength, count(*) AS signals, count(later) AS rated,
       avg((later - current_price) / current_price * 100) AS mean_change_pct,
       avg(CASE WHEN later > current_price THEN 100.0 WHEN later IS NOT NULL THEN 0.0 END) AS rise_pct
FROM (
  SELECT *, lead(current_price, 4) OVER (PARTITION BY symbol ORDER BY bucket) AS later
  FROM (
    SELECT *, CASE
        WHEN current_price > last_price THEN CASE WHEN volume * n * 5 > total * 6 THEN 'STRONG_BULLISH' ELSE 'BULLISH' END
        WHEN current_price < last_price THEN CASE WHEN volume * n * 5 > total * 6 THEN 'STRONG_BEARISH' ELSE 'BEARISH' END
        ELSE 'NEUTRAL' END AS trend_strength
    FROM (
      SELECT *, lag(current_price) OVER w AS last_price,
             sum(volume) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS total,
             count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n
      FROM (
        SELECT epoch_us("timestamp") // 15000000 AS bucket, symbol, sum(volume)::HUGEINT AS volume,
               arg_max(price, {'t': "timestamp", 's': seq, 'i': ingested_at, 'p': price})::DOUBLE AS current_price
        FROM clean_tick_table GROUP BY ALL)
      WINDOW w AS (PARTITION BY symbol ORDER BY bucket))))
GROUP BY trend_strength
