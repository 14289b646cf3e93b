-- Best ten six-month gainers (minimum price 2) of every exchange.
WITH eb AS (
  SELECT b.*, s.ticker, s.name AS symbol_name, s.exchange_id
  FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
  WHERE s.exchange_id IS NOT NULL),
cal AS (SELECT DISTINCT exchange_id, bar_date FROM eb),
t AS (SELECT exchange_id, max(bar_date) AS end_date,
             CAST(max(bar_date) - INTERVAL 6 MONTH AS DATE) AS target_date FROM cal GROUP BY exchange_id),
d AS (SELECT t.exchange_id, t.end_date,
             (SELECT max(c.bar_date) FROM cal c WHERE c.exchange_id = t.exchange_id
                AND c.bar_date <= t.target_date) AS start_date FROM t),
snap AS (
  SELECT eb.exchange_id, eb.ticker AS symbol, coalesce(eb.symbol_name, eb.ticker) AS name, eb.bar_date,
         eb.open, eb.high, eb.low, eb.close, eb.volume
  FROM eb JOIN d ON eb.exchange_id = d.exchange_id
  WHERE eb.bar_date = d.start_date OR eb.bar_date = d.end_date),
pairs AS (
  SELECT h.exchange_id, c.symbol, c.name, h.bar_date AS historic_date, c.bar_date AS most_recent_date,
         h.open AS historic_open, c.open AS current_open, h.high AS historic_high, c.high AS current_high,
         h.low AS historic_low, c.low AS current_low, h.close AS historic_close, c.close AS current_close,
         h.volume AS historic_volume, c.volume AS current_volume,
         CASE WHEN h.close = 0 THEN NULL
              ELSE CAST(c.close - h.close AS DOUBLE) / CAST(h.close AS DOUBLE) END AS percent_growth,
         CAST(c.close - h.close AS DECIMAL(38,8)) AS absolute_growth
  FROM snap h JOIN snap c ON h.exchange_id = c.exchange_id AND h.symbol = c.symbol AND h.bar_date < c.bar_date
  WHERE h.open >= 2 OR c.open >= 2 OR h.high >= 2 OR c.high >= 2
     OR h.low >= 2 OR c.low >= 2 OR h.close >= 2 OR c.close >= 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY exchange_id ORDER BY
    percent_growth DESC NULLS LAST, symbol NULLS LAST, name NULLS LAST, historic_date NULLS LAST,
    most_recent_date NULLS LAST, historic_open NULLS LAST, current_open NULLS LAST, historic_high NULLS LAST,
    current_high NULLS LAST, historic_low NULLS LAST, current_low NULLS LAST, historic_close NULLS LAST,
    current_close NULLS LAST, historic_volume NULLS LAST, current_volume NULLS LAST,
    absolute_growth NULLS LAST) AS INTEGER) AS rank
  FROM pairs)
SELECT exchange_id, rank, symbol, name, historic_date, most_recent_date, historic_open, current_open,
       historic_high, current_high, historic_low, current_low, historic_close, current_close,
       historic_volume, current_volume, percent_growth, absolute_growth
FROM ranked WHERE rank <= 10
