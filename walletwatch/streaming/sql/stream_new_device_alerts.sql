-- Each sender's first use of every device but their earliest.
WITH first_uses AS (
    SELECT sender_account_id, device_id, transaction_id, transaction_timestamp AS first_used
    FROM wallet_transactions
    WHERE sender_account_id IS NOT NULL AND device_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sender_account_id, device_id ORDER BY first_used, transaction_id) = 1
)
SELECT u.*,
       lag(u.device_id) OVER (PARTITION BY sender_account_id ORDER BY first_used, transaction_id) AS previous_device_id,
       d.is_flagged IS TRUE AS device_flagged
FROM first_uses u LEFT JOIN devices d USING (device_id)
QUALIFY previous_device_id IS NOT NULL
