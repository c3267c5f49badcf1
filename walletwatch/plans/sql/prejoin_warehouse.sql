-- Labelled transactions, with their sender's details where account, customer and location all exist.
SELECT t.*, f.is_fraud, f.fraud_type, f.source, s.* EXCLUDE (account_id)
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
LEFT JOIN (
    SELECT account_id, network, customer_id, location_id, kyc_level, sim_swap_count, province, urban_rural, risk_score
    FROM accounts JOIN customers USING (customer_id) JOIN locations USING (location_id)
) s ON s.account_id = t.sender_account_id
