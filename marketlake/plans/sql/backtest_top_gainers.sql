-- Per exchange and month: the ten best six-month gainers, their growth and how they did in the next month.
WITH closes AS (
  SELECT symbol_id, date_trunc('month', bar_date)::DATE AS month, arg_max(close, (bar_date, close)) AS close
  FROM bar_history WHERE close > 0 GROUP BY ALL),
ranked AS (
  SELECT s.exchange_id, c.month, c.symbol_id, (c.close - o.close)::DOUBLE / o.close::DOUBLE AS growth,
         (n.close - c.close)::DOUBLE / c.close::DOUBLE AS next_growth
  FROM closes c JOIN symbol_dim s ON s.symbol_id = c.symbol_id AND s.exchange_id IS NOT NULL
  JOIN closes o ON o.symbol_id = c.symbol_id AND o.month = c.month - INTERVAL 6 MONTH
  LEFT JOIN closes n ON n.symbol_id = c.symbol_id AND n.month = c.month + INTERVAL 1 MONTH),
r AS (SELECT *, row_number() OVER (PARTITION BY exchange_id, month ORDER BY growth DESC, symbol_id) AS rk FROM ranked)
SELECT exchange_id, month, count(*) AS n_ranked, count(*) FILTER (rk <= 10) AS n_picked,
       avg(growth) FILTER (rk <= 10) AS avg_growth, avg(next_growth) FILTER (rk <= 10) AS avg_next_growth,
       avg(next_growth) AS avg_next_all
FROM r GROUP BY exchange_id, month
