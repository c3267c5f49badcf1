-- Runs of at least three consecutive transactions without a label.
WITH ordered AS (
    SELECT t.transaction_id, f.is_fraud, max(f.transaction_id) OVER (ORDER BY t.transaction_id) AS last_labelled_id
    FROM wallet_transactions t LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
)
SELECT last_labelled_id, min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*) AS unlabelled_rows
FROM ordered
WHERE is_fraud IS NULL
GROUP BY last_labelled_id
HAVING count(*) >= 3
