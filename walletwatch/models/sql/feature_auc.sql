-- The ROC area of each numeric attribute, from the mid-ranks of the fraud rows.
WITH features AS (
    SELECT unnest(['amount', 'hour', 'day_of_week', 'month', 'kyc_level', 'sim_swap_count', 'risk_score']) AS feature,
           unnest(range(7)) AS place
), observations AS (
    SELECT f.is_fraud, unnest(range(7)) AS place,
           unnest([t.amount::DOUBLE, hour(t.transaction_timestamp), dayofweek(t.transaction_timestamp),
                   month(t.transaction_timestamp), c.kyc_level, c.sim_swap_count, l.risk_score]) AS value
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
), ranked AS (
    SELECT place, is_fraud,
           rank() OVER (PARTITION BY place ORDER BY value) + (count(*) OVER (PARTITION BY place, value) - 1) / 2
               AS mid_rank
    FROM observations
    WHERE isfinite(value)
)
SELECT feature, count(*) FILTER (is_fraud) AS n_fraud, count(*) FILTER (NOT is_fraud) AS n_legit,
       (avg(mid_rank) FILTER (is_fraud) - (n_fraud + 1) / 2) / nullif(n_legit, 0) AS auc
FROM features LEFT JOIN ranked USING (place)
GROUP BY feature
