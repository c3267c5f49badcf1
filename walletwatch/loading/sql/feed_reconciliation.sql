-- Each feed reference's last version against the first stored transaction that has it.
WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY reference_number) AS feed_versions
    FROM (SELECT DISTINCT * FROM transactions_raw WHERE reference_number <> '')
    QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY transaction_index DESC) = 1
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY reference_number) AS stored_rows
    FROM wallet_transactions
    QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY transaction_id) = 1
), compared AS (
    SELECT d.reference_number, d.feed_versions, coalesce(k.stored_rows, 0) AS stored_rows, k.transaction_id,
           concat_ws(',',
               CASE WHEN d.amount IS DISTINCT FROM k.amount THEN 'amount' END,
               CASE WHEN d.channel IS DISTINCT FROM k.channel THEN 'channel' END,
               CASE WHEN d.currency IS DISTINCT FROM k.currency THEN 'currency' END,
               CASE WHEN d.timestamp IS DISTINCT FROM k.transaction_timestamp THEN 'timestamp' END,
               CASE WHEN d.transaction_type IS DISTINCT FROM k.transaction_type THEN 'transaction_type' END
           ) AS fields
    FROM delivered d LEFT JOIN kept k USING (reference_number)
)
SELECT reference_number, feed_versions, stored_rows, transaction_id,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN fields <> '' THEN 'different' ELSE 'matched' END AS outcome,
       CASE WHEN stored_rows > 0 THEN nullif(fields, '') END AS differing_fields
FROM compared
