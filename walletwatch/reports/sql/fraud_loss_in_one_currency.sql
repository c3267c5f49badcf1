-- Fraud amounts at the latest positive quote on or before their day, per month and fraud type.
WITH converted AS (
    SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month_start, f.fraud_type,
           round(t.amount::DECIMAL(20, 2) * CASE WHEN t.currency = 'USD' THEN 1 ELSE (
               SELECT r.usd_per_unit FROM exchange_rates r
               WHERE r.currency = t.currency AND r.usd_per_unit > 0 AND r.rate_date <= t.transaction_timestamp::DATE
               ORDER BY r.rate_date DESC, r.rate_id DESC LIMIT 1
           ) END, 2) AS loss
    FROM wallet_transactions t JOIN fraud_labels f USING (transaction_id)
    WHERE f.is_fraud
)
SELECT month_start, fraud_type, count(*) AS fraud_cases, count(*) - count(loss) AS unconverted_cases,
       coalesce(sum(loss), 0)::DECIMAL(38, 2) AS loss_usd
FROM converted GROUP BY month_start, fraud_type
