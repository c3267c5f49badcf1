-- Transactions that have a label and a known sender, with their device flag if there is one.
SELECT t.transaction_id, t.amount, t.currency, t.transaction_type, t.channel, t.status,
       hour(t.transaction_timestamp)::INT AS hour,
       dayofweek(t.transaction_timestamp)::INT AS day_of_week,
       month(t.transaction_timestamp)::INT AS month,
       a.network, c.kyc_level, c.sim_swap_count, d.is_flagged AS device_flagged, l.risk_score AS location_risk,
       l.urban_rural, f.is_fraud
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
LEFT JOIN devices d ON d.device_id = t.device_id
