WITH closes AS (
  SELECT symbol_id, bar_date, max(close)::DOUBLE AS close FROM bar_history
  WHERE symbol_id IS NOT NULL AND close > 0 GROUP BY ALL
), growth AS (
  SELECT symbol_id, bar_date, lag(close) OVER (PARTITION BY symbol_id ORDER BY bar_date) AS old, (close - old) / old AS growth FROM closes
), days AS (
  SELECT exchange_id, bar_date, count(*) AS n_symbols, avg(growth) AS avg_growth
  FROM growth JOIN (SELECT DISTINCT symbol_id, exchange_id FROM symbol_dim WHERE exchange_id IS NOT NULL) USING (symbol_id)
  WHERE growth IS NOT NULL GROUP BY ALL
)
SELECT exchange_id, bar_date, n_symbols, avg_growth,
       100 * product(1 + avg_growth) OVER (PARTITION BY exchange_id ORDER BY bar_date) AS index_level
FROM days
