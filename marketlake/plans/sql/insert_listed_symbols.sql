-- New (ticker, exchange) pairs from the listings.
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
    FROM r WHERE code IS NOT NULL AND trim(code) <> '') WHERE k = 1),
newl AS (
  SELECT lw.tkey AS ticker, lw.exchange_id, lw.name, lw.source_id, lw.file_id, CAST(4 AS BIGINT) AS type_id, lw.row_seq
  FROM lw WHERE NOT EXISTS (SELECT 1 FROM symbol_dim s WHERE upper(trim(s.ticker)) = lw.tkey
                                                    AND s.exchange_id IS NOT DISTINCT FROM lw.exchange_id))
SELECT ticker, exchange_id, name, source_id, file_id, type_id FROM newl
