-- Symbol renames a listing batch applies.
WITH f AS (
  SELECT file_id, CASE WHEN regexp_matches(path, '[\\/]') THEN regexp_extract(path, '([^\\/]*)[\\/][^\\/]*$', 1) END AS folder
  FROM file_log),
r AS (
  SELECT l.*, f.folder, e.exchange_id
  FROM listing_stage l JOIN f ON f.file_id = l.file_id
  LEFT JOIN exchange_dim e ON upper(trim(e.name)) = upper(trim(f.folder))
  WHERE f.folder IS NOT NULL),
lw AS (
  SELECT * FROM (
    SELECT r.*, upper(trim(code)) AS tkey,
           row_number() OVER (PARTITION BY upper(trim(code)), exchange_id ORDER BY row_seq DESC) AS k
    FROM r WHERE code IS NOT NULL) WHERE k = 1),
ren AS (
  SELECT s.symbol_id, s.name AS old_name, lw.name AS new_name, lw.source_id, lw.file_id
  FROM lw JOIN symbol_dim s ON upper(trim(s.ticker)) = lw.tkey AND s.exchange_id IS NOT DISTINCT FROM lw.exchange_id
  WHERE s.name IS NOT NULL AND lw.name IS NOT NULL AND upper(rtrim(s.name)) <> upper(rtrim(lw.name)))
SELECT * FROM ren
