WITH series AS (
  SELECT series_id AS id, bar_date, max_by(close, row_seq) AS close FROM portal_bars GROUP BY ALL HAVING max_by(close, row_seq) > 0
), symbols AS (
  SELECT symbol_id AS id, bar_date, max(close) AS close FROM bar_history WHERE symbol_id IS NOT NULL AND close > 0 GROUP BY ALL
), pairs AS (
  SELECT 'series' AS kind, id, bar_date, (close * 100000000)::HUGEINT AS c, lag(c) OVER (PARTITION BY id ORDER BY bar_date) AS o FROM series
  UNION ALL
  SELECT 'symbol', id, bar_date, (close * 100000000)::HUGEINT AS c, lag(c) OVER (PARTITION BY id ORDER BY bar_date) FROM symbols
), changes AS (
  SELECT kind, id, bar_date, sign(c - o) * ((2000 * abs(c - o) + o) // (2 * o)) AS change FROM pairs WHERE o IS NOT NULL
)
SELECT a.id AS series_id, b.id AS symbol_id, count(*) AS n_common, count(*) FILTER (a.change = b.change) AS n_equal
FROM changes a JOIN changes b ON a.kind = 'series' AND b.kind = 'symbol' AND a.bar_date = b.bar_date AND a.change <> 0 AND b.change <> 0
GROUP BY ALL HAVING n_common >= 20 AND 100 * n_equal >= 80 * n_common
