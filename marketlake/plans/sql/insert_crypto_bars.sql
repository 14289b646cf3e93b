-- New BTC bars from the coin series.
WITH c AS (SELECT *, CAST(end_ts AS DATE) AS bar_date FROM crypto_stage WHERE end_ts IS NOT NULL),
cw AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY source_id, bar_date ORDER BY row_seq DESC) AS k FROM c)
       WHERE k = 1),
win AS (
  SELECT cw.row_seq, cw.source_id, s.symbol_id, cw.file_id, cw.bar_date, cw.open, cw.high, cw.low, cw.close, cw.volume,
         CAST(NULL AS DECIMAL(38,8)) AS open_interest
  FROM cw JOIN (SELECT symbol_id FROM symbol_dim WHERE upper(trim(ticker)) = 'BTC') s ON true),
inserted AS (
  SELECT w.source_id, w.symbol_id, w.file_id, w.bar_date, w.open, w.high, w.low, w.close, w.volume,
         CAST(NULL AS DECIMAL(38,8)) AS open_interest, false AS is_altered, false AS is_locked,
         'loader' AS changed_by, TIMESTAMP '2027-01-02 00:00:00' AS changed_at
  FROM win w
  WHERE NOT EXISTS (SELECT 1 FROM bar_history b
                    WHERE b.source_id IS NOT DISTINCT FROM w.source_id
                      AND b.symbol_id IS NOT DISTINCT FROM w.symbol_id AND b.bar_date = w.bar_date))
SELECT * FROM inserted
