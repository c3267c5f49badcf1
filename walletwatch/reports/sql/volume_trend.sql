-- Count, value and fraud rate of labelled transactions per day and month.
WITH grained AS (
    SELECT unnest(['day', 'month']) AS grain, transaction_timestamp, currency, amount, is_fraud
    FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
    WHERE transaction_timestamp IS NOT NULL
)
SELECT grain, date_trunc(grain, transaction_timestamp)::DATE AS period_start, currency,
       count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_cases,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, 100 * avg(is_fraud::INT) AS fraud_rate
FROM grained
GROUP BY 1, 2, 3
