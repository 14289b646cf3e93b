-- NASDAQ bars on the snapped six-month start date and the latest date.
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
