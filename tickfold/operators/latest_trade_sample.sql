-- uses: trade_analytics
SELECT "timestamp", symbol, trades_30sec, cumulative_trades, trade_growth_pct, trade_momentum, activity_level
FROM trade_analytics
ORDER BY "timestamp" DESC, symbol ASC NULLS FIRST
LIMIT 1
