-- Exchange codes from the feed that match no stored exchange.
WITH s AS (
  SELECT row_seq, source_id, file_id, trim(code) AS code, trim(name) AS name, last_trade, trim(country) AS country,
         trim(currency) AS currency, trim(suffix) AS suffix, trim(timezone) AS timezone, is_intraday,
         CAST(advances AS INTEGER) AS advances, CAST(declines AS INTEGER) AS declines, upper(trim(code)) AS ckey
  FROM exchange_stage WHERE trim(code) <> ''),
ew AS (SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY ckey ORDER BY row_seq DESC) AS k FROM s) WHERE k = 1),
locked AS (
  SELECT DISTINCT upper(trim(e.name)) AS ckey FROM exchange_dim e JOIN file_log f ON f.file_id = e.file_id WHERE f.is_locked),
upd AS (
  SELECT e.exchange_id, ew.name AS description, ew.country, ew.currency, ew.suffix, ew.timezone, ew.is_intraday,
         ew.last_trade, ew.advances, ew.declines, ew.source_id, ew.file_id
  FROM exchange_dim e JOIN ew ON upper(trim(e.name)) = ew.ckey
  WHERE ew.ckey NOT IN (SELECT ckey FROM locked)),
newe AS (
  SELECT ew.code AS name, ew.name AS description, ew.country, ew.currency, ew.suffix, ew.timezone, ew.is_intraday,
         ew.last_trade, ew.advances, ew.declines, ew.source_id, ew.file_id, ew.row_seq
  FROM ew WHERE ew.ckey NOT IN (SELECT upper(trim(name)) FROM exchange_dim WHERE name IS NOT NULL))
SELECT name, description, country, currency, suffix, timezone, is_intraday, last_trade, advances, declines,
       source_id, file_id FROM newe
