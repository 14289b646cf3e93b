-- Staged corrections refused because the stored bar has no file or a locked one.
WITH fm AS (
  SELECT f.file_id, e.exchange_id
  FROM file_log f JOIN exchange_dim e
    ON upper(trim(e.name)) = upper(trim(CASE WHEN instr(regexp_extract(f.path, '([^\\/]*)$', 1), '_') > 1
                                             THEN split_part(regexp_extract(f.path, '([^\\/]*)$', 1), '_', 1) END))),
r AS (
  SELECT s.*, CASE WHEN trim(s.ticker) <> '' THEN upper(trim(s.ticker)) END AS tkey, fm.exchange_id,
         coalesce(s.file_id IN (SELECT file_id FROM file_log), false) AS in_log
  FROM eod_stage s LEFT JOIN fm ON fm.file_id = s.file_id),
res AS (
  SELECT x.*, sy.symbol_id FROM r x JOIN symbol_dim sy ON upper(trim(sy.ticker)) = x.tkey AND sy.exchange_id = x.exchange_id),
win AS (
  SELECT * FROM (
    SELECT res.*, row_number() OVER (PARTITION BY source_id, symbol_id, bar_date ORDER BY row_seq DESC) AS rn
    FROM res) WHERE rn = 1)
SELECT w.row_seq, w.source_id, w.symbol_id, w.bar_date, b.file_id AS stored_file_id, b.close AS stored_close,
       w.close AS staged_close, CASE WHEN b.file_id IS NULL THEN 'no_file' ELSE 'locked' END AS reason
FROM win w
JOIN bar_history b ON b.source_id IS NOT DISTINCT FROM w.source_id AND b.symbol_id = w.symbol_id AND b.bar_date = w.bar_date
LEFT JOIN file_log fl ON fl.file_id = b.file_id
WHERE (b.file_id <> w.file_id OR b.open <> w.open OR b.high <> w.high OR b.low <> w.low OR b.close <> w.close OR b.volume <> w.volume OR b.open_interest <> w.open_interest) AND (b.file_id IS NULL OR fl.is_locked)
