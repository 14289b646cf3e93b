-- Price-filtered growth pairs: every NASDAQ start-date bar paired with every end-date bar of the same ticker.
WITH snap AS (
WITH ex AS (
  SELECT coalesce(
    (SELECT min(exchange_id) FROM exchange_dim WHERE upper(trim(name)) = 'NASDAQ'),
    (SELECT min(exchange_id) FROM exchange_dim WHERE CAST(exchange_id AS VARCHAR) = 'NASDAQ')) AS exchange_id),
eb AS (
  SELECT b.*, s.ticker, s.name AS symbol_name
  FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
  WHERE s.exchange_id = (SELECT exchange_id FROM ex)),
d AS (SELECT max(bar_date) AS end_date FROM eb),
d2 AS (
  SELECT end_date,
         (SELECT max(bar_date) FROM eb WHERE bar_date <= CAST(d.end_date - INTERVAL 6 MONTH AS DATE)) AS start_date
  FROM d)
SELECT eb.ticker AS symbol, coalesce(eb.symbol_name, eb.ticker) AS name, eb.bar_date,
       eb.open, eb.high, eb.low, eb.close, eb.volume, eb.open_interest
FROM eb, d2
WHERE eb.bar_date = d2.start_date OR eb.bar_date = d2.end_date
),
pairs AS (
  SELECT c.symbol, c.name, h.bar_date AS historic_date, c.bar_date AS most_recent_date,
         h.open AS historic_open, c.open AS current_open, h.high AS historic_high, c.high AS current_high,
         h.low AS historic_low, c.low AS current_low, h.close AS historic_close, c.close AS current_close,
         h.volume AS historic_volume, c.volume AS current_volume,
         CASE WHEN h.close = 0 THEN NULL
              ELSE CAST(c.close - h.close AS DOUBLE) / CAST(h.close AS DOUBLE) END AS percent_growth,
         CAST(c.close - h.close AS DECIMAL(38,8)) AS absolute_growth
  FROM snap h JOIN snap c ON h.symbol = c.symbol AND h.bar_date < c.bar_date)
SELECT * FROM pairs
WHERE historic_open >= 2 OR current_open >= 2 OR historic_high >= 2 OR current_high >= 2
   OR historic_low >= 2 OR current_low >= 2 OR historic_close >= 2 OR current_close >= 2
