-- Fraud rate and lift by identity check, SIM swap and device flag.
WITH segmented AS (
    SELECT c.kyc_level, (c.sim_swap_count > 0) IS TRUE AS sim_swap_risk, d.is_flagged IS TRUE AS device_flagged,
           c.customer_id, f.is_fraud
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    LEFT JOIN devices d ON d.device_id = t.device_id
)
SELECT kyc_level, sim_swap_risk, device_flagged, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (is_fraud) AS fraud_cases,
       100 * avg(is_fraud::INT) AS fraud_rate,
       avg(is_fraud::INT) / (SELECT nullif(avg(is_fraud::INT), 0) FROM segmented) AS lift
FROM segmented
GROUP BY 1, 2, 3
