-- uses: market_session
SELECT "timestamp", symbol, seq, ingested_at, session
FROM market_session m
WHERE symbol IN (
  SELECT w.symbol FROM watchlist w
  WHERE w.list_name = CASE m.session WHEN 'weekend' THEN 'weekend' WHEN 'open' THEN 'open' ELSE 'off_hours' END)
