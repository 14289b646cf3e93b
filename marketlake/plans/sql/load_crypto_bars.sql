-- All bars after the coin load: BTC ensured, unlocked bars overwritten, new days inserted.
WITH c AS (SELECT *, CAST(end_ts AS DATE) AS bar_date FROM crypto_stage WHERE end_ts IS NOT NULL),
cw AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY source_id, bar_date ORDER BY row_seq DESC) AS k FROM c)
       WHERE k = 1),
newsym AS (
  SELECT (SELECT max(symbol_id) FROM symbol_dim) + 1 AS symbol_id, 'BTC' AS ticker
  WHERE EXISTS (SELECT 1 FROM crypto_stage) AND NOT EXISTS (SELECT 1 FROM symbol_dim WHERE upper(trim(ticker)) = 'BTC')),
syms AS (SELECT symbol_id, ticker FROM symbol_dim UNION ALL SELECT symbol_id, ticker FROM newsym),
win AS (
  SELECT cw.row_seq, cw.source_id, s.symbol_id, cw.file_id, cw.bar_date, cw.open, cw.high, cw.low, cw.close, cw.volume,
         CAST(NULL AS DECIMAL(38,8)) AS open_interest
  FROM cw JOIN (SELECT symbol_id FROM syms WHERE upper(trim(ticker)) = 'BTC') s ON true),
j AS (
  SELECT b.*, w.file_id AS n_file_id, w.open AS n_open, w.high AS n_high, w.low AS n_low, w.close AS n_close, w.volume AS n_volume, w.row_seq IS NOT NULL AS hit, fl.is_locked AS lk
  FROM bar_history b
  LEFT JOIN win w ON b.source_id IS NOT DISTINCT FROM w.source_id AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id
                   AND b.bar_date = w.bar_date
  LEFT JOIN file_log fl ON fl.file_id = b.file_id),
a AS (SELECT j.*, coalesce(j.hit AND j.file_id IS NOT NULL AND j.lk = false, false) AS ap FROM j),
updated AS (SELECT source_id, symbol_id, CASE WHEN ap THEN n_file_id ELSE file_id END AS file_id, bar_date, CASE WHEN ap THEN n_open ELSE open END AS open, CASE WHEN ap THEN n_high ELSE high END AS high, CASE WHEN ap THEN n_low ELSE low END AS low, CASE WHEN ap THEN n_close ELSE close END AS close, CASE WHEN ap THEN n_volume ELSE volume END AS volume, open_interest, is_altered, is_locked, CASE WHEN ap THEN 'loader' ELSE changed_by END AS changed_by, CASE WHEN ap THEN TIMESTAMP '2027-01-02 00:00:00' ELSE changed_at END AS changed_at FROM a),
inserted AS (
  SELECT w.source_id, w.symbol_id, w.file_id, w.bar_date, w.open, w.high, w.low, w.close, w.volume,
         CAST(NULL AS DECIMAL(38,8)) AS open_interest, false AS is_altered, false AS is_locked,
         'loader' AS changed_by, TIMESTAMP '2027-01-02 00:00:00' AS changed_at
  FROM win w
  WHERE NOT EXISTS (SELECT 1 FROM bar_history b
                    WHERE b.source_id IS NOT DISTINCT FROM w.source_id
                      AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id AND b.bar_date = w.bar_date))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
