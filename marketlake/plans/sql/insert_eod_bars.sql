-- New bars of the daily batch: resolved winners whose key is not stored.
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
    FROM res) WHERE rn = 1),
inserted AS (
  SELECT w.source_id, w.symbol_id, w.file_id, w.bar_date, w.open, w.high, w.low, w.close, w.volume,
         w.open_interest AS open_interest, false AS is_altered, false AS is_locked,
         'loader' AS changed_by, TIMESTAMP '2027-01-02 00:00:00' AS changed_at
  FROM win w
  WHERE NOT EXISTS (SELECT 1 FROM bar_history b
                    WHERE b.source_id IS NOT DISTINCT FROM w.source_id
                      AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id AND b.bar_date = w.bar_date))
SELECT * FROM inserted
