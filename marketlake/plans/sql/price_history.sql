-- Bars of the company whose named symbol has the most bars, with exchange and source names.
WITH c AS (
  SELECT s.symbol_id, upper(rtrim(s.name)) AS company, count(*) AS n
  FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
  WHERE s.name IS NOT NULL GROUP BY s.symbol_id, s.name
  ORDER BY n DESC, s.symbol_id LIMIT 1)
SELECT s.symbol_id, s.ticker, s.name, e.name AS exchange_name, f.name AS source_name, b.bar_date,
       b.open, b.high, b.low, b.close, b.volume, b.open_interest
FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
LEFT JOIN exchange_dim e ON e.exchange_id = s.exchange_id
LEFT JOIN feed_sources f ON f.source_id = b.source_id
WHERE upper(rtrim(s.name)) = (SELECT company FROM c)
ORDER BY b.bar_date, s.ticker
