-- Symbols sharing their trimmed, upper-cased ticker with another symbol.
WITH k AS (SELECT upper(trim(ticker)) AS k, count(*) AS n_same FROM symbol_dim GROUP BY 1 HAVING count(*) > 1)
SELECT s.symbol_id, s.ticker, s.name, s.exchange_id, e.name AS exchange_name, k.n_same
FROM symbol_dim s JOIN k ON upper(trim(s.ticker)) = k.k
LEFT JOIN exchange_dim e ON e.exchange_id = s.exchange_id
ORDER BY s.ticker NULLS LAST, exchange_name NULLS LAST, s.symbol_id
