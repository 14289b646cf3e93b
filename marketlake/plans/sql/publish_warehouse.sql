-- Every stored bar with its calendar year.
SELECT *, CAST(year(bar_date) AS INTEGER) AS year FROM bar_history
