-- The labels after merging the feed's last verdict on each reference.
WITH verdicts AS (
    SELECT reference_number, is_fraud, fraud_type
    FROM transactions_raw
    WHERE is_fraud IS NOT NULL AND reference_number <> ''
    QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY transaction_index DESC) = 1
), changes AS (
    SELECT t.transaction_id, v.is_fraud, v.fraud_type, 'synthetic' AS source,
           CASE WHEN f.transaction_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM wallet_transactions t
    JOIN verdicts v USING (reference_number)
    LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
    WHERE v.is_fraud IS DISTINCT FROM f.is_fraud OR v.fraud_type IS DISTINCT FROM f.fraud_type
)
SELECT * FROM changes
UNION ALL
SELECT f.*, 'kept' FROM fraud_labels f ANTI JOIN changes USING (transaction_id)
