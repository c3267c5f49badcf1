-- What each transaction's sender did strictly before it, within an hour and within a day.
SELECT transaction_id, sender_account_id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       coalesce(sum(amount) OVER last_day, 0)::DECIMAL(28, 2) AS amount_24h,
       max(transaction_timestamp) OVER all_earlier AS previous_timestamp
FROM wallet_transactions
WHERE sender_account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW last_hour AS (PARTITION BY sender_account_id ORDER BY epoch_us(transaction_timestamp)
                     RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY sender_account_id ORDER BY epoch_us(transaction_timestamp)
                    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       all_earlier AS (PARTITION BY sender_account_id ORDER BY epoch_us(transaction_timestamp)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
