-- Exchange-0 symbols paired with same-ticker symbols on real exchanges, each with its own source and file.
SELECT u.symbol_id AS unknown_symbol_id, u.ticker, us.name AS unknown_source_name, uf.path AS unknown_path,
       s.symbol_id, e.name AS exchange_name, ss.name AS source_name, sf.path
FROM symbol_dim u
JOIN symbol_dim s ON upper(trim(u.ticker)) = upper(trim(s.ticker)) AND s.exchange_id IS NOT NULL AND s.exchange_id <> 0
LEFT JOIN feed_sources us ON us.source_id = u.source_id
LEFT JOIN file_log uf ON uf.file_id = u.file_id
LEFT JOIN feed_sources ss ON ss.source_id = s.source_id
LEFT JOIN file_log sf ON sf.file_id = s.file_id
LEFT JOIN exchange_dim e ON e.exchange_id = s.exchange_id
WHERE u.exchange_id = 0
