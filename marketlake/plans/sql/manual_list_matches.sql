-- Stored symbols beside the manual-list rows that carry their ticker.
SELECT s.symbol_id, s.ticker, s.name, s.exchange_id, m.row_seq, m.description, m.file_id
FROM symbol_dim s JOIN manual_stage m ON upper(trim(s.ticker)) = upper(trim(m.ticker))
