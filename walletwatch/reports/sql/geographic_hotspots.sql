-- Urban and rural areas by fraud rate, beside their prior risk.
WITH areas AS (
    SELECT l.province, l.urban_rural, count(*) AS total_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
           ((20000 * fraud_cases + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2) AS fraud_rate,
           avg(l.risk_score) FILTER (isfinite(l.risk_score)) AS avg_risk_score
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    GROUP BY l.province, l.urban_rural
)
SELECT *, (row_number() OVER (ORDER BY fraud_rate DESC, province NULLS LAST, urban_rural NULLS LAST))::INT AS position
FROM areas
