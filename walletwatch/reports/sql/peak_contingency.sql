-- Peak hours against fraud: observed and expected counts of all four cells.
WITH marked AS (
    SELECT hour(t.transaction_timestamp) IN (12, 13, 18, 19, 20, 21, 22, 23) AS is_peak_hour, f.is_fraud, 1 AS weight
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    WHERE t.transaction_timestamp IS NOT NULL
    UNION ALL
    VALUES (false, false, 0), (false, true, 0), (true, false, 0), (true, true, 0)
), cells AS (
    SELECT is_peak_hour, is_fraud, sum(weight)::BIGINT AS observed FROM marked GROUP BY 1, 2
)
SELECT *,
       sum(observed) OVER (PARTITION BY is_peak_hour) * sum(observed) OVER (PARTITION BY is_fraud)
           / nullif(sum(observed) OVER (), 0) AS expected
FROM cells
