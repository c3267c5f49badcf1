-- Cases, share and value of each fraud type per currency.
WITH vectors AS (
    SELECT fraud_type, currency, count(*) AS cases, sum(amount) AS total, count(amount) AS n
    FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud
    GROUP BY 1, 2
)
SELECT fraud_type, currency, cases, 100 * cases / sum(cases) OVER () AS share_pct,
       coalesce(total, 0)::DECIMAL(28, 2) AS total_amount,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_amount
FROM vectors
