WITH ratios(p, q) AS (
  VALUES (3, 2), (2, 1), (3, 1), (4, 1), (5, 1), (10, 1), (2, 3), (1, 2), (1, 3), (1, 4), (1, 5), (1, 10)
), closes AS (
  SELECT series_id, bar_date, max_by(b, row_seq) AS b FROM portal_bars AS b GROUP BY ALL HAVING max_by(close, row_seq) > 0
), pairs AS (
  SELECT series_id, bar_date, b, lag(b.close) OVER (PARTITION BY series_id ORDER BY bar_date) AS before FROM closes
), splits AS (
  SELECT series_id, bar_date, p / q AS ratio FROM pairs, ratios
  WHERE b.open > 0 AND before::DECIMAL(26, 8) * 100 * q BETWEEN 95 * p * b.open::DECIMAL(26, 8) AND 105 * p * b.open::DECIMAL(26, 8)
), factors AS (
  SELECT c.series_id, c.bar_date, any_value(c.b) AS b, coalesce(product(s.ratio), 1) AS factor
  FROM closes c LEFT JOIN splits s ON s.series_id = c.series_id AND s.bar_date > c.bar_date GROUP BY ALL
)
SELECT series_id, bar_date, factor, b.open / factor AS open, b.high / factor AS high, b.low / factor AS low, b.close / factor AS close,
       b.volume * factor AS volume
FROM factors
