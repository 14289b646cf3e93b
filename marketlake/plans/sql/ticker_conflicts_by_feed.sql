-- Tickers that two or more feeds place on two or more exchanges.
SELECT upper(trim(s.ticker)) AS ticker, count(DISTINCT s.exchange_id) AS n_exchanges,
       count(DISTINCT s.source_id) AS n_sources,
       coalesce(string_agg(DISTINCT e.name, ',' ORDER BY e.name), '') AS exchanges
FROM symbol_dim s LEFT JOIN exchange_dim e ON e.exchange_id = s.exchange_id
WHERE s.source_id IS NOT NULL AND s.exchange_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT s.exchange_id) >= 2 AND count(DISTINCT s.source_id) >= 2
