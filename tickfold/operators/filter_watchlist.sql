SELECT "timestamp"::TIMESTAMP AS "timestamp", symbol, price, volume, open_price, high_price, low_price, close_price,
       vwap, accumulated_volume, trade_count, event_type, seq, ingested_at::TIMESTAMP AS ingested_at
FROM stock_prices
WHERE symbol IN (SELECT symbol FROM watchlist WHERE list_name = 'default')
