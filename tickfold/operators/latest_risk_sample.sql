-- uses: risk_analytics
SELECT "timestamp", symbol, current_price, volatility_pct_20sec, risk_level, volatility_trend
FROM risk_analytics
ORDER BY "timestamp" DESC, symbol ASC NULLS FIRST
LIMIT 1
