-- The last usable version of every feed reference.
SELECT * FROM transactions_raw
WHERE reference_number <> '' AND amount IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY transaction_index DESC) = 1
