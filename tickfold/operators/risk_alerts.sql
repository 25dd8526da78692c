-- uses: risk_analytics
SELECT symbol, risk_level, volatility_pct_20sec, volatility_trend
FROM risk_analytics
WHERE risk_level IN ('HIGH_RISK', 'ELEVATED_RISK')
