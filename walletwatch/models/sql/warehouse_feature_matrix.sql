-- The 15 model features and the label of every analysable transaction.
SELECT t.transaction_id, t.amount::DOUBLE AS amount,
       hour(t.transaction_timestamp)::INT AS hour,
       dayofweek(t.transaction_timestamp)::INT AS day_of_week,
       month(t.transaction_timestamp)::INT AS month,
       c.kyc_level, c.sim_swap_count,
       CASE WHEN isfinite(l.risk_score) THEN l.risk_score END AS location_risk,
       ((isodow(t.transaction_timestamp) > 5) IS TRUE)::INT AS is_weekend,
       ((c.sim_swap_count > 0) IS TRUE)::INT AS sim_swap_risk,
       CASE WHEN t.currency IS NOT NULL THEN dense_rank() OVER (ORDER BY t.currency NULLS LAST) - 1 END::INT
           AS currency_encoded,
       CASE WHEN transaction_type IS NOT NULL THEN dense_rank() OVER (ORDER BY transaction_type NULLS LAST) - 1 END::INT
           AS transaction_type_encoded,
       CASE WHEN t.channel IS NOT NULL THEN dense_rank() OVER (ORDER BY t.channel NULLS LAST) - 1 END::INT
           AS channel_encoded,
       CASE WHEN a.network IS NOT NULL THEN dense_rank() OVER (ORDER BY a.network NULLS LAST) - 1 END::INT
           AS network_encoded,
       CASE WHEN l.urban_rural IS NOT NULL THEN dense_rank() OVER (ORDER BY l.urban_rural NULLS LAST) - 1 END::INT
           AS urban_rural_encoded,
       (d.is_flagged IS TRUE)::INT AS device_flagged_encoded,
       f.is_fraud::INT AS label
FROM wallet_transactions t
JOIN fraud_labels f USING (transaction_id)
JOIN accounts a ON a.account_id = t.sender_account_id
JOIN customers c USING (customer_id)
JOIN locations l USING (location_id)
LEFT JOIN devices d ON d.device_id = t.device_id
