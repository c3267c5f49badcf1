-- The fraud rate of each hour of the day.
SELECT hour(t.transaction_timestamp)::INT AS hour, count(*) AS total_transactions,
       count(*) FILTER (f.is_fraud) AS fraud_cases, 100 * avg(f.is_fraud::INT) AS fraud_rate
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
GROUP BY 1
