-- Transactions that repeat an earlier one, and whether their label moves to it.
WITH copies AS (
    SELECT t.transaction_id, t.reference_number, min(t.transaction_id) OVER alike AS kept_transaction_id,
           min(f.transaction_id) OVER alike AS first_labelled
    FROM wallet_transactions t LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
    WHERE t.reference_number <> ''
    WINDOW alike AS (PARTITION BY t.reference_number, t.amount, t.currency, t.transaction_timestamp)
)
SELECT transaction_id, kept_transaction_id, reference_number, (transaction_id = first_labelled) IS TRUE AS label_moved
FROM copies
WHERE transaction_id <> kept_transaction_id
