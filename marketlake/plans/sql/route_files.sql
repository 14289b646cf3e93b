-- Landed files labelled daily or historic and by open-interest layout; unmatched names stay unrouted.
WITH p AS (SELECT path, lower(path) AS lp, lower(regexp_extract(path, '([^\\/]*)$', 1)) AS n FROM landed_files),
k AS (
  SELECT *, CASE
    WHEN starts_with(lp, lower('D:\EOD Data\Daily\')) AND ends_with(n, '.csv') THEN 'daily'
    WHEN starts_with(lp, lower('D:\EOD Data\History\'))
         AND regexp_matches(substr(lp, length('D:\EOD Data\History\') + 1), '^[^\\]+\\[^\\]*\.zip$') THEN 'historic'
  END AS kind FROM p)
SELECT path, kind, CASE
  WHEN kind = 'daily' AND (starts_with(n, 'amex') OR starts_with(n, 'asx') OR starts_with(n, 'eurex') OR starts_with(n, 'forex') OR starts_with(n, 'index') OR starts_with(n, 'lse') OR starts_with(n, 'nasdaq') OR starts_with(n, 'nyse') OR starts_with(n, 'otcbb') OR starts_with(n, 'sgx') OR starts_with(n, 'tsx') OR starts_with(n, 'tsxv') OR starts_with(n, 'usmf')) THEN 'no_open_interest'
  WHEN kind = 'daily' AND (starts_with(n, 'cfe') OR starts_with(n, 'liffe') OR starts_with(n, 'mgex') OR starts_with(n, 'nybot') OR starts_with(n, 'wce')) THEN 'open_interest'
  WHEN kind = 'historic' AND (starts_with(n, 'asx') OR starts_with(n, 'forex') OR starts_with(n, 'index') OR starts_with(n, 'lse') OR starts_with(n, 'nasdaq') OR starts_with(n, 'nyse') OR starts_with(n, 'otcbb') OR starts_with(n, 'sgx') OR starts_with(n, 'tsx') OR starts_with(n, 'tsxv') OR starts_with(n, 'usmf')) THEN 'no_open_interest'
  WHEN kind = 'historic' AND (starts_with(n, 'cfe') OR starts_with(n, 'liffe') OR starts_with(n, 'mgex') OR starts_with(n, 'nybot') OR starts_with(n, 'wce') OR starts_with(n, 'eurex')) THEN 'open_interest'
END AS layout
FROM k
