-- Latest close per normalised ticker and file-named exchange; ties broken by the highest row_seq.
WITH fx AS (
  SELECT file_id, upper(trim(CASE WHEN instr(regexp_extract(path, '([^\\/]*)$', 1), '_') > 1
                                  THEN split_part(regexp_extract(path, '([^\\/]*)$', 1), '_', 1) END)) AS exchange
  FROM file_log),
r AS (
  SELECT CASE WHEN trim(s.ticker) <> '' THEN upper(trim(s.ticker)) END AS ticker, fx.exchange, s.bar_date, s.close,
         s.row_seq
  FROM eod_stage s LEFT JOIN fx ON fx.file_id = s.file_id)
SELECT ticker, exchange, bar_date, close, row_seq FROM (
  SELECT r.*, row_number() OVER (PARTITION BY ticker, exchange ORDER BY bar_date DESC, row_seq DESC) AS k
  FROM r WHERE ticker IS NOT NULL) WHERE k = 1
