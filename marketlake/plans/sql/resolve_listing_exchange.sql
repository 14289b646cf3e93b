-- Exchange of each listing row from the last folder of its file path.
WITH f AS (
  SELECT file_id, CASE WHEN regexp_matches(path, '[\\/]') THEN regexp_extract(path, '([^\\/]*)[\\/][^\\/]*$', 1) END AS folder
  FROM file_log),
r AS (
  SELECT l.*, f.folder, e.exchange_id
  FROM listing_stage l JOIN f ON f.file_id = l.file_id
  LEFT JOIN exchange_dim e ON upper(trim(e.name)) = upper(trim(f.folder))
  WHERE f.folder IS NOT NULL)
SELECT row_seq, folder, exchange_id FROM r
