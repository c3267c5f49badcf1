-- Networks by the fraud rate of what their accounts send.
WITH networks AS (
    SELECT a.network, count(*) AS total, count(*) FILTER (f.is_fraud) AS fraud,
           ((20000 * fraud + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2) AS fraud_rate
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    GROUP BY a.network
)
SELECT *, (row_number() OVER (ORDER BY fraud_rate DESC, network NULLS LAST))::INT AS position
FROM networks
