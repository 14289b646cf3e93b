-- Advancing, declining and unchanged (source, symbol) keys per exchange and day.
WITH daily AS (
  SELECT source_id, symbol_id, bar_date, max(close) AS close
  FROM bar_history WHERE close IS NOT NULL GROUP BY 1, 2, 3),
moves AS (
  SELECT *, lag(close) OVER (PARTITION BY source_id, symbol_id ORDER BY bar_date) AS prev FROM daily)
SELECT s.exchange_id, m.bar_date,
       count(*) FILTER (WHERE m.close > m.prev) AS advances,
       count(*) FILTER (WHERE m.close < m.prev) AS declines,
       count(*) FILTER (WHERE m.close = m.prev) AS unchanged
FROM moves m JOIN symbol_dim s ON m.symbol_id = s.symbol_id
WHERE m.prev IS NOT NULL
GROUP BY 1, 2
