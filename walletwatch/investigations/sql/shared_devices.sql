-- Handsets from which at least two customers send money.
SELECT t.device_id, d.customer_id AS owner_customer_id, d.is_flagged,
       count(DISTINCT a.customer_id) AS customer_count, count(DISTINCT a.account_id) AS account_count,
       count(*) AS total_transactions,
       CASE WHEN d.customer_id IS NOT NULL THEN count(*) FILTER (a.customer_id <> d.customer_id) END
           AS foreign_transactions,
       count(*) FILTER (f.is_fraud) AS fraud_cases
FROM wallet_transactions t
JOIN accounts a ON a.account_id = t.sender_account_id
LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
LEFT JOIN devices d ON d.device_id = t.device_id
WHERE t.device_id IS NOT NULL AND a.customer_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING customer_count >= 2
