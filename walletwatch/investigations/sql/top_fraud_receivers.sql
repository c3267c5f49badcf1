-- The ten wallets that received most fraud from each province's residents.
WITH receivers AS (
    SELECT l.province, t.receiver_account_id, count(*) AS fraud_cases,
           count(DISTINCT t.sender_account_id) AS victim_count,
           coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS fraud_amount
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    WHERE f.is_fraud AND t.receiver_account_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT province, (row_number() OVER worst_first)::INT AS position, receiver_account_id, fraud_cases, victim_count,
       fraud_amount
FROM receivers
WINDOW worst_first AS (PARTITION BY province ORDER BY fraud_cases DESC, fraud_amount DESC, receiver_account_id)
QUALIFY row_number() OVER worst_first <= 10
