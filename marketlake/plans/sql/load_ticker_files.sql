-- All bars after the per-ticker load: retag, discovery, unlocked overwrites, inserts.
WITH f AS (
  SELECT file_id, upper(split_part(regexp_extract(path, '([^\\/]*)$', 1), '.', 1)) AS ticker,
         coalesce(contains(lower(CASE WHEN instr(path, '\') > 0 THEN regexp_extract(path, '^(.*)\\[^\\]*$', 1) END),
                           lower('\ETFs')), false) AS fund
  FROM file_log),
tr AS (
  SELECT s.row_seq, CASE WHEN f.fund THEN 9 ELSE s.source_id END AS source_id, s.file_id, s.bar_date,
         s.open, s.high, s.low, s.close, s.volume, s.open_interest, f.ticker AS tkey
  FROM ticker_stage s JOIN f ON f.file_id = s.file_id),
files2 AS (SELECT fl.file_id, fl.is_locked FROM file_log fl),
cand AS (SELECT * FROM tr WHERE tkey NOT IN (SELECT upper(trim(ticker)) FROM symbol_dim)),
last AS (SELECT * FROM (SELECT cand.*, row_number() OVER (PARTITION BY tkey ORDER BY row_seq DESC) AS k FROM cand) WHERE k = 1),
newsym AS (SELECT (SELECT max(symbol_id) FROM symbol_dim) + row_number() OVER (ORDER BY row_seq) AS symbol_id,
                  tkey AS ticker FROM last),
syms AS (SELECT symbol_id, ticker FROM symbol_dim UNION ALL SELECT symbol_id, ticker FROM newsym),
res AS (
  SELECT x.*, sy.symbol_id FROM tr x JOIN syms sy ON upper(trim(sy.ticker)) = x.tkey),
win AS (
  SELECT * FROM (
    SELECT res.*, row_number() OVER (PARTITION BY source_id, symbol_id, bar_date ORDER BY row_seq DESC) AS rn
    FROM res) WHERE rn = 1),
j AS (
  SELECT b.*, w.file_id AS n_file_id, w.open AS n_open, w.high AS n_high, w.low AS n_low, w.close AS n_close, w.volume AS n_volume, w.open_interest AS n_open_interest, w.row_seq IS NOT NULL AS hit, fl.is_locked AS lk
  FROM bar_history b
  LEFT JOIN win w ON b.source_id IS NOT DISTINCT FROM w.source_id AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id
                   AND b.bar_date = w.bar_date
  LEFT JOIN file_log fl ON fl.file_id = b.file_id),
a AS (SELECT j.*, coalesce(j.hit AND j.file_id IS NOT NULL AND j.lk = false, false) AS ap FROM j),
updated AS (SELECT source_id, symbol_id, CASE WHEN ap THEN n_file_id ELSE file_id END AS file_id, bar_date, CASE WHEN ap THEN n_open ELSE open END AS open, CASE WHEN ap THEN n_high ELSE high END AS high, CASE WHEN ap THEN n_low ELSE low END AS low, CASE WHEN ap THEN n_close ELSE close END AS close, CASE WHEN ap THEN n_volume ELSE volume END AS volume, CASE WHEN ap THEN n_open_interest ELSE open_interest END AS open_interest, is_altered, is_locked, CASE WHEN ap THEN 'loader' ELSE changed_by END AS changed_by, CASE WHEN ap THEN TIMESTAMP '2027-01-02 00:00:00' ELSE changed_at END AS changed_at FROM a),
inserted AS (
  SELECT w.source_id, w.symbol_id, w.file_id, w.bar_date, w.open, w.high, w.low, w.close, w.volume,
         w.open_interest AS open_interest, false AS is_altered, false AS is_locked,
         'loader' AS changed_by, TIMESTAMP '2027-01-02 00:00:00' AS changed_at
  FROM win w
  WHERE NOT EXISTS (SELECT 1 FROM bar_history b
                    WHERE b.source_id IS NOT DISTINCT FROM w.source_id
                      AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id AND b.bar_date = w.bar_date))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
