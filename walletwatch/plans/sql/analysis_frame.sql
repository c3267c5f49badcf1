-- Transactions that have a label and a known sender, with both.
SELECT t.transaction_id, t.amount, t.currency, t.transaction_type, t.channel,
       hour(t.transaction_timestamp)::INT AS hour,
       dayofweek(t.transaction_timestamp)::INT AS day_of_week,
       month(t.transaction_timestamp)::INT AS month,
       a.network, c.kyc_level, c.sim_swap_count, l.province, l.urban_rural, l.risk_score, f.is_fraud, f.fraud_type
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
