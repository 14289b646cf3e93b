-- Registered files mapped to the exchange named before the first '_' of their short name.
SELECT f.file_id, e.exchange_id, e.name AS exchange_name
FROM file_log f JOIN exchange_dim e
  ON upper(trim(e.name)) = upper(trim(CASE WHEN instr(regexp_extract(f.path, '([^\\/]*)$', 1), '_') > 1
                                           THEN split_part(regexp_extract(f.path, '([^\\/]*)$', 1), '_', 1) END))
