-- Provinces by fraud rate. Rounding is done in integers, halves away from zero.
WITH provinces AS (
    SELECT l.province, count(*) AS total_transactions, count(*) FILTER (f.is_fraud) AS fraud_cases,
           ((20000 * fraud_cases + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2) AS fraud_rate,
           sum(t.amount) FILTER (f.is_fraud) AS lost, count(t.amount) FILTER (f.is_fraud) AS n
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    GROUP BY l.province
)
SELECT province, total_transactions, fraud_cases, fraud_rate,
       (sign(lost) * (((abs(lost) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_fraud_amount,
       (row_number() OVER (ORDER BY fraud_rate DESC, province NULLS LAST))::INT AS position
FROM provinces
