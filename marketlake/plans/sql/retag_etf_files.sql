-- Registered fund-folder files move from the stock feed to the fund feed.
WITH f AS (
  SELECT file_id, upper(split_part(regexp_extract(path, '([^\\/]*)$', 1), '.', 1)) AS ticker,
         coalesce(contains(lower(CASE WHEN instr(path, '\') > 0 THEN regexp_extract(path, '^(.*)\\[^\\]*$', 1) END),
                           lower('\ETFs')), false) AS fund
  FROM file_log),
tr AS (
  SELECT s.row_seq, CASE WHEN f.fund THEN 9 ELSE s.source_id END AS source_id, s.file_id, s.bar_date,
         s.open, s.high, s.low, s.close, s.volume, s.open_interest, f.ticker AS tkey
  FROM ticker_stage s JOIN f ON f.file_id = s.file_id)
SELECT fl.file_id, fl.path, CASE WHEN f.fund AND fl.source_id = 10 THEN 9 ELSE fl.source_id END AS source_id
FROM file_log fl JOIN f ON f.file_id = fl.file_id
