-- Symbols with no source take the source of the latest manual-list row with their ticker.
SELECT s.symbol_id, s.ticker,
       coalesce(s.source_id, (SELECT m.source_id FROM manual_stage m WHERE upper(trim(m.ticker)) = upper(trim(s.ticker))
                              ORDER BY m.row_seq DESC LIMIT 1)) AS source_id
FROM symbol_dim s
