-- Look-back target snapped back to the exchange's last trading date on or before it.
WITH cal AS (
  SELECT DISTINCT s.exchange_id, b.bar_date
  FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
  WHERE s.exchange_id IS NOT NULL),
t AS (
  SELECT exchange_id, max(bar_date) AS end_date,
         CAST(max(bar_date) - INTERVAL 6 MONTH AS DATE) AS target_date
  FROM cal GROUP BY exchange_id)
SELECT t.exchange_id, t.end_date, t.target_date,
       (SELECT max(c.bar_date) FROM cal c
        WHERE c.exchange_id = t.exchange_id AND c.bar_date <= t.target_date) AS start_date
FROM t
