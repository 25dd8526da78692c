-- uses: price_analytics, trade_analytics, risk_analytics, momentum_analytics
SELECT p.symbol, p."timestamp", p.current_price, p.pct_change_1min, p.pct_change_5min,
       t.trade_growth_pct, t.trade_momentum, t.activity_level,
       r.volatility_pct_20sec, r.risk_level, r.volatility_trend,
       m.momentum_pct, m.trend_strength, m.volume_classification
FROM (SELECT * FROM price_analytics QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1) p
JOIN (SELECT * FROM trade_analytics QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1) t
  ON p.symbol IS NOT DISTINCT FROM t.symbol
JOIN (SELECT * FROM risk_analytics QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1) r
  ON p.symbol IS NOT DISTINCT FROM r.symbol
JOIN (SELECT * FROM momentum_analytics QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1) m
  ON p.symbol IS NOT DISTINCT FROM m.symbol
