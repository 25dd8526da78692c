-- uses: base_price_metrics
SELECT "timestamp", symbol, current_price, open_price, high_price, low_price, volume_10sec, trades_10sec,
       price_range_10sec, vwap_10sec,
       CASE WHEN open_price <> 0 THEN round(price_range_10sec * 100 / open_price, 6) END AS volatility_pct_period,
       round(current_price - open_price, 6) AS price_change_period,
       round(current_price - p1, 6) AS price_change_10sec,
       round(current_price - p6, 6) AS price_change_1min,
       round(current_price - p18, 6) AS price_change_3min,
       round(current_price - p30, 6) AS price_change_5min,
       CASE WHEN open_price > 0 THEN round((current_price - open_price) * 100 / open_price, 6) ELSE 0 END AS pct_change_period,
       CASE WHEN p1 > 0 THEN round((current_price - p1) * 100 / p1, 6) ELSE 0 END AS pct_change_10sec,
       CASE WHEN p6 > 0 THEN round((current_price - p6) * 100 / p6, 6) ELSE 0 END AS pct_change_1min,
       CASE WHEN p18 > 0 THEN round((current_price - p18) * 100 / p18, 6) ELSE 0 END AS pct_change_3min,
       CASE WHEN p30 > 0 THEN round((current_price - p30) * 100 / p30, 6) ELSE 0 END AS pct_change_5min,
       CASE WHEN vwap_10sec > 0 THEN round((current_price - vwap_10sec) * 100 / vwap_10sec, 6) ELSE 0 END AS price_vs_vwap_pct
FROM (
  SELECT *,
         lag(current_price, 1) OVER (PARTITION BY symbol ORDER BY "timestamp") AS p1,
         lag(current_price, 6) OVER (PARTITION BY symbol ORDER BY "timestamp") AS p6,
         lag(current_price, 18) OVER (PARTITION BY symbol ORDER BY "timestamp") AS p18,
         lag(current_price, 30) OVER (PARTITION BY symbol ORDER BY "timestamp") AS p30
  FROM base_price_metrics
)
