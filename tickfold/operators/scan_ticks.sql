SELECT "timestamp"::TIMESTAMP AS "timestamp", symbol, price, volume, open_price, high_price, low_price, close_price,
       vwap, accumulated_volume, trade_count, event_type, seq, ingested_at::TIMESTAMP AS ingested_at
FROM stock_prices
WHERE "timestamp" >= TIMESTAMPTZ '2031-03-05 14:30:00+00' AND "timestamp" < TIMESTAMPTZ '2031-03-05 21:00:00+00'
  AND symbol IN ('KVX', 'QZA')
