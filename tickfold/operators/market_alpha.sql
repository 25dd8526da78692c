-- uses: clean_tick_table
SELECT symbol, count(own) AS hours,
       CASE WHEN count(own) >= 3 AND min(market) < max(market) THEN round(regr_slope(own, market), 12) END AS beta,
       CASE WHEN count(own) >= 3 AND min(market) < max(market) THEN round(regr_intercept(own, market), 12) END AS alpha,
       CASE WHEN count(own) >= 3 AND min(market) < max(market) AND min(own) < max(own) THEN round(corr(own, market), 12) END AS correlation
FROM (
  SELECT symbol, own, CASE WHEN own IS NOT NULL THEN avg(own) OVER (PARTITION BY hour) END AS market
  FROM (
    SELECT symbol, hour, CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR THEN price / lag(price) OVER w - 1 END AS own
    FROM (SELECT symbol, date_trunc('hour', "timestamp") AS hour,
                 arg_max(price, {'t': "timestamp", 's': seq, 'i': ingested_at, 'p': price})::DOUBLE AS price
          FROM clean_tick_table GROUP BY ALL)
    WINDOW w AS (PARTITION BY symbol ORDER BY hour)))
GROUP BY symbol
