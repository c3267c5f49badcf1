-- Sets of copies of a transaction that are labelled both fraud and legitimate.
SELECT reference_number, amount, currency, transaction_timestamp, min(transaction_id) AS first_labelled_id,
       first(is_fraud ORDER BY transaction_id) AS first_verdict, count(*) FILTER (is_fraud) AS fraud_verdicts,
       count(*) FILTER (NOT is_fraud) AS legitimate_verdicts
FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
WHERE reference_number <> ''
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT is_fraud) = 2
