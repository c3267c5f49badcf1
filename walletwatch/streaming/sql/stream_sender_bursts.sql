-- Runs of at least three of a sender's transactions with no pause over ten minutes.
WITH paused AS (
    SELECT *, transaction_timestamp - INTERVAL 600 SECOND
                  > lag(transaction_timestamp) OVER (PARTITION BY sender_account_id ORDER BY transaction_timestamp)
                  AS after_pause
    FROM wallet_transactions
    WHERE sender_account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender_account_id ORDER BY transaction_timestamp) AS run
    FROM paused
)
SELECT sender_account_id, min(transaction_timestamp) AS first_timestamp, max(transaction_timestamp) AS last_timestamp,
       count(*) AS total_transactions, count(DISTINCT receiver_account_id) AS receiver_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM runs
GROUP BY sender_account_id, run
HAVING count(*) >= 3
