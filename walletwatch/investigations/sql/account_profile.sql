-- Every wallet's activity as sender and as receiver.
WITH sent AS (
    SELECT sender_account_id AS account_id, count(*) AS n, sum(amount) AS total,
           count(DISTINCT receiver_account_id) AS partners, count(*) FILTER (is_fraud) AS frauds,
           min(transaction_timestamp) AS earliest, max(transaction_timestamp) AS latest
    FROM wallet_transactions LEFT JOIN fraud_labels USING (transaction_id)
    GROUP BY 1
), received AS (
    SELECT receiver_account_id AS account_id, count(*) AS n, sum(amount) AS total,
           count(DISTINCT sender_account_id) AS partners, count(*) FILTER (is_fraud) AS frauds,
           min(transaction_timestamp) AS earliest, max(transaction_timestamp) AS latest
    FROM wallet_transactions LEFT JOIN fraud_labels USING (transaction_id)
    GROUP BY 1
)
SELECT a.account_id, coalesce(s.n, 0) AS sent_count, coalesce(r.n, 0) AS received_count,
       coalesce(s.total, 0)::DECIMAL(28, 2) AS sent_amount, coalesce(r.total, 0)::DECIMAL(28, 2) AS received_amount,
       coalesce(s.partners, 0) AS receiver_count, coalesce(r.partners, 0) AS sender_count,
       coalesce(s.frauds, 0) AS fraud_sent, coalesce(r.frauds, 0) AS fraud_received,
       least(s.earliest, r.earliest) AS first_active, greatest(s.latest, r.latest) AS last_active
FROM accounts a
LEFT JOIN sent s USING (account_id)
LEFT JOIN received r USING (account_id)
