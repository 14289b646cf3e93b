-- Directory, short name, name without last extension and name up to the first dot of every file.
WITH p AS (SELECT file_id, path, regexp_extract(path, '([^\\/]*)$', 1) AS short_name FROM file_log)
SELECT file_id,
       CASE WHEN regexp_matches(path, '[\\/]') THEN regexp_extract(path, '^(.*)[\\/][^\\/]*$', 1) END AS directory,
       short_name, regexp_replace(short_name, '\.[^.]*$', '') AS no_ext, split_part(short_name, '.', 1) AS to_first_dot
FROM p
