-- Volume and fraud between each pair of networks.
SELECT s.network AS sender_network, r.network AS receiver_network, t.currency, count(*) AS total_transactions,
       count(f.transaction_id) AS labelled_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
       coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(t.amount) FILTER (f.is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount
FROM wallet_transactions t
LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
LEFT JOIN accounts s ON s.account_id = t.sender_account_id
LEFT JOIN accounts r ON r.account_id = t.receiver_account_id
GROUP BY 1, 2, 3
