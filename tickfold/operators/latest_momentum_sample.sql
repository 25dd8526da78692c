-- uses: momentum_analytics
SELECT "timestamp", symbol, current_price, momentum_pct, trend_strength, volume_classification
FROM momentum_analytics
ORDER BY "timestamp" DESC, symbol ASC NULLS FIRST
LIMIT 1
