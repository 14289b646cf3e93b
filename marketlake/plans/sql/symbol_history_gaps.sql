-- Runs of trading sessions of its exchange that a (source, symbol) has no bar for, between two of its bars.
WITH days AS (
    SELECT DISTINCT b.source_id, b.symbol_id, s.exchange_id, b.bar_date
    FROM bar_history b JOIN symbol_dim s USING (symbol_id)
    WHERE s.exchange_id IS NOT NULL AND b.bar_date IS NOT NULL
), pairs AS (
    SELECT *, lag(bar_date) OVER (PARTITION BY source_id, symbol_id, exchange_id ORDER BY bar_date) AS previous
    FROM days
), calendar AS (
    SELECT DISTINCT exchange_id, bar_date AS session FROM days
)
SELECT p.source_id, p.symbol_id, p.exchange_id, min(c.session) AS first_missing, max(c.session) AS last_missing,
       count(*) AS n_missing
FROM pairs p JOIN calendar c ON c.exchange_id = p.exchange_id AND c.session > p.previous AND c.session < p.bar_date
GROUP BY p.source_id, p.symbol_id, p.exchange_id, p.bar_date
