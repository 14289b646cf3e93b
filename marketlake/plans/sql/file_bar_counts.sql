-- Stored and staged bars per registered file.
SELECT f.file_id, f.path, f.is_locked,
       coalesce((SELECT count(*) FROM bar_history b WHERE b.file_id = f.file_id), 0) AS n_bars,
       coalesce((SELECT count(*) FROM eod_stage e WHERE e.file_id = f.file_id), 0)
     + coalesce((SELECT count(*) FROM ticker_stage t WHERE t.file_id = f.file_id), 0) AS n_staged
FROM file_log f
