-- Daily totals per sender's province and currency.
SELECT t.transaction_timestamp::DATE AS tx_date, l.province, t.currency, count(*) AS total_transactions,
       count(*) - count(f.transaction_id) AS unlabelled_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
       coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS total_amount
FROM wallet_transactions t
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
LEFT JOIN fraud_labels f ON f.transaction_id = t.transaction_id
WHERE t.transaction_timestamp IS NOT NULL
GROUP BY 1, 2, 3
