-- Symbols with no source recorded.
SELECT symbol_id, ticker, name, exchange_id, file_id FROM symbol_dim WHERE source_id IS NULL
