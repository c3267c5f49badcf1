-- Counts and amounts per month, place, currency and fraud type.
SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month_start, l.province, l.urban_rural, t.currency,
       f.fraud_type, count(*) AS total_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
       coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(t.amount) FILTER (f.is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
GROUP BY 1, 2, 3, 4, 5
