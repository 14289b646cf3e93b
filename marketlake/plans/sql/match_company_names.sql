WITH pairs AS (
  SELECT s.series_id, s.name, d.symbol_id,
         length(upper(trim(s.name))) AS n, upper(trim(s.name)) AS a, upper(trim(d.name)) AS b
  FROM portal_series s JOIN symbol_dim d ON abs(length(trim(s.name)) - length(trim(d.name))) <= 2
  WHERE trim(s.name) <> '' AND trim(d.name) <> ''
), near AS (
  -- the built-in distance counts bytes, so characters beyond ASCII are replaced by single bytes that occur in no name
  SELECT series_id, name, symbol_id, levenshtein(translate(a, 'ÄÖÜÉÈÑÓÍÁÇØÅß', '!"#$%*+/:;<=>'), translate(b, 'ÄÖÜÉÈÑÓÍÁÇØÅß', '!"#$%*+/:;<=>')) AS distance FROM pairs
)
SELECT series_id, name, distance::INT AS distance, count(*) AS n_symbols, min(symbol_id) AS symbol_id
FROM near JOIN (SELECT series_id, min(distance) AS distance FROM near GROUP BY ALL) USING (series_id, distance)
WHERE distance <= 2 GROUP BY ALL
