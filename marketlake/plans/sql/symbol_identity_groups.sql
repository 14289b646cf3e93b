-- Connected components of symbols linked by equal ticker key or equal non-null name key.
WITH RECURSIVE edges AS (
  SELECT a.symbol_id AS src, b.symbol_id AS dst
  FROM symbol_dim a JOIN symbol_dim b ON upper(trim(a.ticker)) = upper(trim(b.ticker))
  UNION
  SELECT a.symbol_id, b.symbol_id
  FROM symbol_dim a JOIN symbol_dim b ON upper(rtrim(a.name)) = upper(rtrim(b.name))
  WHERE a.name IS NOT NULL AND b.name IS NOT NULL),
reach(src, dst) AS (
  SELECT symbol_id, symbol_id FROM symbol_dim
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
g AS (SELECT src AS symbol_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT symbol_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
