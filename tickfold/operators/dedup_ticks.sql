SELECT r.first."timestamp"::TIMESTAMP AS "timestamp", symbol, r.first.price AS price, r.first.volume AS volume,
       r.first.open_price AS open_price, r.first.high_price AS high_price, r.first.low_price AS low_price,
       r.first.close_price AS close_price, r.first.vwap AS vwap, r.first.accumulated_volume AS accumulated_volume,
       r.first.trade_count AS trade_count, r.first.event_type AS event_type, seq,
       r.first.ingested_at::TIMESTAMP AS ingested_at
FROM (
  SELECT symbol, seq,
         min({'ingested_at': ingested_at, 'timestamp': "timestamp", 'price': price, 'volume': volume,
              'open_price': open_price, 'high_price': high_price, 'low_price': low_price,
              'close_price': close_price, 'vwap': vwap, 'accumulated_volume': accumulated_volume,
              'trade_count': trade_count, 'event_type': event_type}) AS first
  FROM stock_prices
  GROUP BY symbol, seq
) r
