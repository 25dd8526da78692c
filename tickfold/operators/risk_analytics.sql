-- uses: base_risk_metrics
SELECT "timestamp", symbol, current_price, volatility_pct_20sec, price_stddev_20sec, vwap_20sec,
       price_updates_20sec, volume_20sec,
       round(s5 / n5, 6) AS avg_volatility_100sec,
       round(volatility_pct_20sec - coalesce(v1, 0), 6) AS volatility_change,
       CASE WHEN vwap_20sec > 0 THEN round((current_price - vwap_20sec) * 100 / vwap_20sec, 6) ELSE 0 END AS price_vs_vwap_pct,
       CASE WHEN 2 * vd * n5 > 3 * s5 THEN 'HIGH_RISK'
            WHEN 5 * vd * n5 > 6 * s5 THEN 'ELEVATED_RISK'
            WHEN 2 * vd * n5 < s5 THEN 'LOW_RISK'
            ELSE 'NORMAL_RISK' END AS risk_level,
       CASE WHEN 10 * vd > 11 * v1d THEN 'INCREASING_VOLATILITY'
            WHEN 10 * vd < 9 * v1d THEN 'DECREASING_VOLATILITY'
            ELSE 'STABLE_VOLATILITY' END AS volatility_trend
FROM (
  SELECT *,
         CAST(volatility_pct_20sec AS DECIMAL(38, 6)) AS vd,
         lag(volatility_pct_20sec, 1) OVER (PARTITION BY symbol ORDER BY "timestamp") AS v1,
         CAST(lag(volatility_pct_20sec, 1) OVER (PARTITION BY symbol ORDER BY "timestamp") AS DECIMAL(38, 6)) AS v1d,
         sum(CAST(volatility_pct_20sec AS DECIMAL(38, 6))) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
         count(volatility_pct_20sec) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5
  FROM base_risk_metrics
)
