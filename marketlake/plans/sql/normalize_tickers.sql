-- Staged tickers trimmed of spaces and upper-cased; unusable ones rejected.
SELECT row_seq, CASE WHEN trim(ticker) <> '' THEN upper(trim(ticker)) END AS ticker,
       coalesce(trim(ticker) = '', true) AS rejected
FROM eod_stage
