-- uses: base_momentum_metrics
SELECT "timestamp", symbol, current_price, high_15sec, low_15sec, volume_15sec, trades_15sec, price_spread,
       tick_count_15sec, avg_volume_per_trade,
       round(current_price - period_open, 6) AS price_momentum,
       CASE WHEN period_open > 0 THEN round((current_price - period_open) * 100 / period_open, 6) ELSE 0 END AS momentum_pct,
       volume_15sec - coalesce(u1, 0) AS volume_momentum,
       CASE WHEN su <> 0 THEN round(volume_15sec * n / su, 6) END AS volume_vs_avg_ratio,
       CASE WHEN sp > 0 THEN round((pd * n - sp) * 100 / sp, 6) ELSE 0 END AS price_vs_avg_pct,
       CASE WHEN high_15sec = low_15sec THEN 50
            ELSE round((current_price - low_15sec) * 100 / (high_15sec - low_15sec), 6) END AS price_position_pct,
       CASE WHEN current_price > p1 THEN (CASE WHEN 5 * volume_15sec * n > 6 * su THEN 'STRONG_BULLISH' ELSE 'BULLISH' END)
            WHEN current_price < p1 THEN (CASE WHEN 5 * volume_15sec * n > 6 * su THEN 'STRONG_BEARISH' ELSE 'BEARISH' END)
            ELSE 'NEUTRAL' END AS trend_strength,
       CASE WHEN 2 * volume_15sec * n > 3 * su THEN 'HIGH_VOLUME'
            WHEN 5 * volume_15sec * n > 6 * su THEN 'ELEVATED_VOLUME'
            WHEN 5 * volume_15sec * n < 4 * su THEN 'LOW_VOLUME'
            ELSE 'NORMAL_VOLUME' END AS volume_classification
FROM (
  SELECT *,
         CAST(current_price AS DECIMAL(38, 6)) AS pd,
         lag(current_price, 1) OVER (PARTITION BY symbol ORDER BY "timestamp") AS p1,
         lag(volume_15sec, 1) OVER (PARTITION BY symbol ORDER BY "timestamp") AS u1,
         sum(CAST(current_price AS DECIMAL(38, 6))) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS sp,
         sum(volume_15sec) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS su,
         count(*) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n
  FROM base_momentum_metrics
)
