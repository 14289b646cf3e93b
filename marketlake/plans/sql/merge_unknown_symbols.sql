-- All bars after merging symbols parked on exchange 0 into their only same-ticker symbol on a real exchange.
WITH real AS (
  SELECT upper(trim(ticker)) AS k, min(symbol_id) AS target FROM symbol_dim
  WHERE exchange_id IS NOT NULL AND exchange_id <> 0 GROUP BY 1 HAVING count(*) = 1),
moves AS (
  SELECT s.symbol_id, r.target FROM symbol_dim s JOIN real r ON upper(trim(s.ticker)) = r.k WHERE s.exchange_id = 0),
moved AS (
  SELECT b.*, m.target, min(b.symbol_id) OVER (PARTITION BY b.source_id, m.target, b.bar_date) AS first_id
  FROM bar_history b JOIN moves m ON m.symbol_id = b.symbol_id)
SELECT source_id, symbol_id, file_id, bar_date, open, high, low, close, volume, open_interest, is_altered, is_locked,
       changed_by, changed_at
FROM bar_history WHERE symbol_id IS NULL OR symbol_id NOT IN (SELECT symbol_id FROM moves)
UNION ALL
SELECT source_id, target, file_id, bar_date, open, high, low, close, volume, open_interest, is_altered, is_locked,
       'loader', TIMESTAMP '2027-01-02 00:00:00'
FROM moved m WHERE symbol_id = first_id AND NOT EXISTS (
  SELECT 1 FROM bar_history b WHERE b.symbol_id = m.target AND b.source_id IS NOT DISTINCT FROM m.source_id
                                AND b.bar_date = m.bar_date)
