-- Each province's days against the 28 days before them.
WITH days AS (
    SELECT l.province, t.transaction_timestamp::DATE AS tx_date, count(*) AS total_transactions,
           count(*) FILTER (f.is_fraud) AS fraud_cases
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    WHERE t.transaction_timestamp IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT d.*, coalesce(sum(b.total_transactions), 0)::BIGINT AS baseline_transactions,
           coalesce(sum(b.fraud_cases), 0)::BIGINT AS baseline_fraud
    FROM days d
    LEFT JOIN days b ON b.province IS NOT DISTINCT FROM d.province AND d.tx_date - b.tx_date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4
)
SELECT *,
       fraud_cases >= 3 AND baseline_transactions > 0
           AND fraud_cases * baseline_transactions > 2 * baseline_fraud * total_transactions AS is_spike
FROM compared
