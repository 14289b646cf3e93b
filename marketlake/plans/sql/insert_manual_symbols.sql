-- New symbols from manual lists, the description becoming the name.
WITH f AS (SELECT file_id, upper(trim(regexp_replace(regexp_extract(path, '([^\\/]*)$', 1), '\.[^.]*$', ''))) AS k FROM file_log),
r AS (
  SELECT m.row_seq, m.source_id, m.file_id, e.exchange_id, upper(trim(m.ticker)) AS tkey, trim(m.description) AS description
  FROM manual_stage m JOIN f ON f.file_id = m.file_id JOIN exchange_dim e ON upper(trim(e.name)) = f.k),
mw AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY tkey ORDER BY row_seq DESC) AS q FROM r) WHERE q = 1),
upd AS (
  SELECT s.symbol_id, mw.description, mw.exchange_id, mw.source_id, mw.file_id
  FROM symbol_dim s LEFT JOIN file_log fl ON fl.file_id = s.file_id
  JOIN mw ON upper(trim(s.ticker)) = mw.tkey
  WHERE NOT coalesce(fl.is_locked, false) AND s.description IS NOT NULL AND s.description <> mw.description),
newm AS (
  SELECT mw.tkey AS ticker, mw.exchange_id, mw.description AS name, CAST(NULL AS VARCHAR) AS description,
         mw.source_id, mw.file_id, CAST(4 AS BIGINT) AS type_id, mw.row_seq
  FROM mw WHERE mw.tkey NOT IN (SELECT upper(trim(ticker)) FROM symbol_dim))
SELECT ticker, exchange_id, name, description, source_id, file_id, type_id FROM newm
