-- uses: price_analytics
SELECT "timestamp", symbol, current_price, pct_change_1min, pct_change_5min, price_vs_vwap_pct
FROM price_analytics
ORDER BY "timestamp" DESC, symbol ASC NULLS FIRST
LIMIT 1
