SELECT symbol,
       arg_max("timestamp", {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price})::TIMESTAMP AS "timestamp",
       arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS price
FROM stock_prices
GROUP BY symbol
