-- uses: base_trade_metrics, base_price_metrics, base_risk_metrics, base_momentum_metrics
SELECT r.symbol, r.day, r.v AS raw_volume, t.v AS trade_volume, p.v AS price_volume, k.v AS risk_volume,
       m.v AS momentum_volume,
       coalesce(r.v = t.v AND r.v = p.v AND r.v = k.v AND r.v = m.v, false) AS consistent
FROM (SELECT symbol, CAST("timestamp" AS DATE) AS day, CAST(sum(volume) AS BIGINT) AS v FROM stock_prices GROUP BY 1, 2) r
LEFT JOIN (SELECT symbol, CAST("timestamp" AS DATE) AS day, CAST(sum(volume_30sec) AS BIGINT) AS v FROM base_trade_metrics GROUP BY 1, 2) t
  ON t.symbol IS NOT DISTINCT FROM r.symbol AND t.day = r.day
LEFT JOIN (SELECT symbol, CAST("timestamp" AS DATE) AS day, CAST(sum(volume_10sec) AS BIGINT) AS v FROM base_price_metrics GROUP BY 1, 2) p
  ON p.symbol IS NOT DISTINCT FROM r.symbol AND p.day = r.day
LEFT JOIN (SELECT symbol, CAST("timestamp" AS DATE) AS day, CAST(sum(volume_20sec) AS BIGINT) AS v FROM base_risk_metrics GROUP BY 1, 2) k
  ON k.symbol IS NOT DISTINCT FROM r.symbol AND k.day = r.day
LEFT JOIN (SELECT symbol, CAST("timestamp" AS DATE) AS day, CAST(sum(volume_15sec) AS BIGINT) AS v FROM base_momentum_metrics GROUP BY 1, 2) m
  ON m.symbol IS NOT DISTINCT FROM r.symbol AND m.day = r.day
