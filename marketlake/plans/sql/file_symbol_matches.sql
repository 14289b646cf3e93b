-- Symbols that per-ticker history files resolve to through their file stem.
WITH f AS (
  SELECT path, split_part(regexp_extract(path, '([^\\/]*)$', 1), '.', 1) AS file_stem
  FROM file_log WHERE file_id IN (SELECT file_id FROM ticker_stage))
SELECT DISTINCT e.name AS exchange_name, s.ticker, f.file_stem, f.path
FROM f JOIN symbol_dim s ON upper(trim(s.ticker)) = upper(trim(f.file_stem))
LEFT JOIN exchange_dim e ON e.exchange_id = s.exchange_id
ORDER BY exchange_name NULLS LAST, ticker NULLS LAST, path NULLS LAST
