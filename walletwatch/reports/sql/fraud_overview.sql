-- Analysable transactions, their fraud rate, and how many stored transactions are left out.
SELECT count(*) AS total_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
       ((20000 * fraud_cases + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2) AS fraud_rate,
       (SELECT count(*) FROM wallet_transactions) - count(*) AS excluded_transactions
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
