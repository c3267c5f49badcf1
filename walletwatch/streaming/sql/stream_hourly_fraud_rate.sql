-- Volume and fraud rate per hour and network, with repeated deliveries counted once.
SELECT date_trunc('hour', timestamp) AS window_start, network, count(*) AS total_transactions,
       count(is_fraud) AS labelled_transactions, count(*) FILTER (is_fraud) AS fraud_cases,
       100 * avg(is_fraud::INT) AS fraud_rate
FROM (SELECT DISTINCT * FROM transactions_raw WHERE timestamp IS NOT NULL)
GROUP BY 1, 2
