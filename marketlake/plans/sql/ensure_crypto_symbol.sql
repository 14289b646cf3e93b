-- The BTC symbol to add when the coin batch has rows and no BTC symbol exists.
WITH f AS (SELECT source_id, file_id FROM crypto_stage ORDER BY row_seq LIMIT 1)
SELECT 'BTC' AS ticker, 'BitCoin' AS name, CAST(0 AS BIGINT) AS exchange_id, CAST(4 AS BIGINT) AS type_id,
       source_id, file_id
FROM f WHERE NOT EXISTS (SELECT 1 FROM symbol_dim WHERE upper(trim(ticker)) = 'BTC')
