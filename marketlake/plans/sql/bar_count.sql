-- Number of stored bars, plain and with thousands separators.
SELECT count(*) AS n_bars, format('{:,}', count(*)) AS n_bars_text FROM bar_history
