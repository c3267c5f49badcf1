-- Count, mean, median and maximum amount of each class.
WITH classes AS (
    SELECT f.is_fraud, count(*) AS count, sum(t.amount) AS total, count(t.amount) AS n,
           median(t.amount::DECIMAL(21, 3)) AS middle, max(t.amount) AS max_amount
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    GROUP BY f.is_fraud
)
SELECT is_fraud, count,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS avg_amount,
       round(middle, 2)::DECIMAL(18, 2) AS med_amount, max_amount
FROM classes
