-- uses: dedup_ticks
SELECT * FROM dedup_ticks
WHERE symbol IS NOT NULL AND lower(symbol) <> 'unknown' AND price > 0
  AND "timestamp" <= ingested_at + INTERVAL 1 HOUR
