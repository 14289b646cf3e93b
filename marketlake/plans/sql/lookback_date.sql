-- Newest bar date per exchange minus six months (day clamped to month end).
WITH e AS (
  SELECT s.exchange_id, max(b.bar_date) AS end_date
  FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
  WHERE s.exchange_id IS NOT NULL GROUP BY s.exchange_id)
SELECT exchange_id, end_date, CAST(end_date - INTERVAL 6 MONTH AS DATE) AS target_date FROM e
