SELECT day, CAST(rank AS INTEGER) AS rank, symbol, CAST(open_price AS DOUBLE) AS open_price,
       CAST(last_price AS DOUBLE) AS last_price,
       CASE WHEN open_price > 0 THEN round((last_price - open_price) * 100 / open_price, 6) ELSE 0 END AS change_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY
              CASE WHEN open_price > 0 THEN abs(CAST(last_price AS DECIMAL(38, 6)) - open_price) / open_price ELSE 0 END DESC,
              symbol ASC) AS rank
  FROM (
    SELECT symbol, CAST("timestamp" AS DATE) AS day,
           arg_min(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS open_price,
           arg_max(price, {'t': epoch_us("timestamp"), 's': seq, 'i': epoch_us(ingested_at), 'p': price}) AS last_price
    FROM stock_prices WHERE symbol IS NOT NULL GROUP BY 1, 2
  )
)
WHERE rank <= 5
