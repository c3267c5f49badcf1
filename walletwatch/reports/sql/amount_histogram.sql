-- Amounts from 0 to 500 in 50 bins of width 500/49 that include their upper edge.
WITH amounts AS (
    SELECT f.is_fraud, t.amount
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    WHERE t.amount BETWEEN 0 AND 500
), bins AS (
    SELECT unnest([false, true]) AS is_fraud, range::INT AS bin FROM range(50)
)
SELECT b.is_fraud, b.bin, b.bin * 500 / 49 AS bin_centre, count(x.amount) AS row_count
FROM bins b
LEFT JOIN amounts x
    ON x.is_fraud = b.is_fraud AND 49 * x.amount > 500 * b.bin - 250 AND 49 * x.amount <= 500 * b.bin + 250
GROUP BY b.is_fraud, b.bin
