-- Newest bar date per exchange.
SELECT s.exchange_id, max(b.bar_date) AS end_date
FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
WHERE s.exchange_id IS NOT NULL
GROUP BY s.exchange_id
