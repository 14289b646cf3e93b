-- Key, reference, not-null, length and file-name violations as rows.
SELECT * FROM (
  SELECT 'feed_sources', 'primary_key', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM feed_sources GROUP BY source_id HAVING count(*) > 1
  UNION ALL SELECT 'file_log', 'primary_key', 'file_id', CAST(file_id AS VARCHAR), count(*) FROM file_log GROUP BY file_id HAVING count(*) > 1
  UNION ALL SELECT 'exchange_dim', 'primary_key', 'exchange_id', CAST(exchange_id AS VARCHAR), count(*) FROM exchange_dim GROUP BY exchange_id HAVING count(*) > 1
  UNION ALL SELECT 'symbol_dim', 'primary_key', 'symbol_id', CAST(symbol_id AS VARCHAR), count(*) FROM symbol_dim GROUP BY symbol_id HAVING count(*) > 1
  UNION ALL SELECT 'feed_sources', 'foreign_key', 'parent_id', CAST(parent_id AS VARCHAR), count(*) FROM feed_sources WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY parent_id
  UNION ALL SELECT 'file_log', 'foreign_key', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM file_log WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
  UNION ALL SELECT 'exchange_dim', 'foreign_key', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM exchange_dim WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
  UNION ALL SELECT 'exchange_dim', 'foreign_key', 'file_id', CAST(file_id AS VARCHAR), count(*) FROM exchange_dim WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_log WHERE file_id IS NOT NULL) GROUP BY file_id
  UNION ALL SELECT 'symbol_dim', 'foreign_key', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM symbol_dim WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
  UNION ALL SELECT 'symbol_dim', 'foreign_key', 'exchange_id', CAST(exchange_id AS VARCHAR), count(*) FROM symbol_dim WHERE exchange_id IS NOT NULL AND exchange_id NOT IN (SELECT exchange_id FROM exchange_dim WHERE exchange_id IS NOT NULL) GROUP BY exchange_id
  UNION ALL SELECT 'symbol_dim', 'foreign_key', 'file_id', CAST(file_id AS VARCHAR), count(*) FROM symbol_dim WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_log WHERE file_id IS NOT NULL) GROUP BY file_id
  UNION ALL SELECT 'bar_history', 'foreign_key', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM bar_history WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
  UNION ALL SELECT 'bar_history', 'foreign_key', 'symbol_id', CAST(symbol_id AS VARCHAR), count(*) FROM bar_history WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT symbol_id FROM symbol_dim WHERE symbol_id IS NOT NULL) GROUP BY symbol_id
  UNION ALL SELECT 'bar_history', 'foreign_key', 'file_id', CAST(file_id AS VARCHAR), count(*) FROM bar_history WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_log WHERE file_id IS NOT NULL) GROUP BY file_id
  UNION ALL SELECT 'symbol_dim', 'not_null', 'ticker', CAST(NULL AS VARCHAR), count(*) FROM symbol_dim WHERE ticker IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'exchange_dim', 'not_null', 'name', CAST(NULL AS VARCHAR), count(*) FROM exchange_dim WHERE name IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'bar_history', 'not_null', 'bar_date', CAST(NULL AS VARCHAR), count(*) FROM bar_history WHERE bar_date IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'file_log', 'not_null', 'path', CAST(NULL AS VARCHAR), count(*) FROM file_log WHERE path IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'symbol_dim', 'length', 'ticker', ticker, count(*) FROM symbol_dim WHERE length(ticker) > 255 GROUP BY ticker
  UNION ALL SELECT 'symbol_dim', 'length', 'name', name, count(*) FROM symbol_dim WHERE length(name) > 255 GROUP BY name
  UNION ALL SELECT 'exchange_dim', 'length', 'name', name, count(*) FROM exchange_dim WHERE length(name) > 255 GROUP BY name
  UNION ALL SELECT 'file_log', 'file_name', 'path', path, count(*) FROM file_log WHERE path IS NOT NULL AND NOT regexp_matches(path, '\\.*\.') GROUP BY path
) AS v(table_name, rule, column_name, bad_value, n_rows)
