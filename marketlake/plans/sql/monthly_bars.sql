-- Monthly OHLCV per source, symbol and month.
SELECT source_id, symbol_id, CAST(date_trunc('month', bar_date) AS DATE) AS month,
       arg_min(open, row(bar_date, file_id IS NULL, coalesce(file_id, 0), open)) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, row(bar_date, file_id IS NOT NULL, coalesce(file_id, 0), close)) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume, count(*) AS n_bars,
       min(bar_date) AS first_date, max(bar_date) AS last_date
FROM bar_history
GROUP BY 1, 2, 3
