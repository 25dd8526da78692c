-- uses: momentum_analytics
SELECT symbol, trend_strength, momentum_pct, volume_classification
FROM momentum_analytics
WHERE trend_strength LIKE '%BULLISH%'
