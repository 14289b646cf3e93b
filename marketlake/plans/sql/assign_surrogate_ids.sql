-- Ids for unseen staged tickers after the largest symbol id, by first appearance.
WITH t AS (
  SELECT upper(trim(ticker)) AS ticker, min(row_seq) AS first_row_seq FROM eod_stage
  WHERE trim(ticker) <> '' AND upper(trim(ticker)) NOT IN (SELECT upper(trim(ticker)) FROM symbol_dim)
  GROUP BY 1)
SELECT ticker, first_row_seq, (SELECT max(symbol_id) FROM symbol_dim) + row_number() OVER (ORDER BY first_row_seq) AS symbol_id
FROM t
