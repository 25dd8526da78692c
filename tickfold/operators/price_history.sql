-- uses: price_analytics
SELECT "timestamp", symbol, current_price, pct_change_1min, pct_change_5min
FROM price_analytics
WHERE symbol = 'KVX'
ORDER BY "timestamp" DESC
