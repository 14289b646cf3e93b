-- Per company (name, else ticker; upper-cased, right-trimmed): date range, extremes, volume.
SELECT upper(rtrim(coalesce(s.name, s.ticker))) AS company, min(b.bar_date) AS first_date,
       max(b.bar_date) AS last_date, min(b.low) AS lowest_low, max(b.high) AS highest_high,
       CAST(sum(b.volume) AS DECIMAL(38,8)) AS total_volume, count(*) AS n_bars
FROM bar_history b JOIN symbol_dim s ON b.symbol_id = s.symbol_id
GROUP BY 1
