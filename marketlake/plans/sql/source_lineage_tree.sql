-- Every feed resolved to the top of its parent chain, with depth and name path.
WITH RECURSIVE walk(source_id, cur, depth, name_path, parent) AS (
  SELECT source_id, source_id, 0, name, parent_id FROM feed_sources
  UNION ALL
  SELECT w.source_id, p.source_id, w.depth + 1, p.name || ' > ' || w.name_path, p.parent_id
  FROM walk w JOIN feed_sources p ON p.source_id = w.parent
  WHERE w.depth <= (SELECT count(*) FROM feed_sources)),
ends AS (
  SELECT w.*, (w.parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_sources f WHERE f.source_id = w.parent)) AS missing
  FROM walk w
  WHERE w.parent IS NULL OR NOT EXISTS (SELECT 1 FROM feed_sources f WHERE f.source_id = w.parent))
SELECT f.source_id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth, e.name_path,
       coalesce(e.missing, true) AS broken
FROM feed_sources f LEFT JOIN ends e ON e.source_id = f.source_id
