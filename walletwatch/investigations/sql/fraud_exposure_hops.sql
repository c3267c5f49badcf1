-- The distance of every reachable wallet from the nearest wallet that received fraud.
WITH RECURSIVE reached (account_id, hops, origin_account_id) USING KEY (account_id) AS (
    SELECT DISTINCT receiver_account_id, 0, receiver_account_id
    FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud AND receiver_account_id IS NOT NULL
    UNION ALL
    SELECT t.receiver_account_id, min(r.hops) + 1, min(r.origin_account_id)
    FROM reached r
    JOIN wallet_transactions t ON t.sender_account_id = r.account_id
    WHERE t.receiver_account_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY t.receiver_account_id
)
SELECT * FROM reached
