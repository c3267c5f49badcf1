-- Transfers that forward 80% to 100% of the wallet's latest receipt within the hour.
WITH transfers AS (
    SELECT * FROM wallet_transactions
    WHERE amount > 0 AND currency IS NOT NULL AND transaction_timestamp IS NOT NULL
      AND sender_account_id <> receiver_account_id
), receipts AS (
    SELECT * FROM transfers
    QUALIFY transaction_id
        = max(transaction_id) OVER (PARTITION BY receiver_account_id, currency, transaction_timestamp)
)
SELECT o.transaction_id AS out_transaction_id, i.transaction_id AS in_transaction_id, o.sender_account_id AS account_id,
       i.amount AS in_amount, o.amount AS out_amount,
       i.transaction_timestamp AS in_timestamp, o.transaction_timestamp AS out_timestamp
FROM transfers o
ASOF JOIN receipts i
    ON i.receiver_account_id = o.sender_account_id AND i.currency = o.currency
   AND o.transaction_timestamp > i.transaction_timestamp
WHERE o.transaction_timestamp <= i.transaction_timestamp + INTERVAL 1 HOUR
  AND o.amount BETWEEN 0.8 * i.amount::DECIMAL(28, 2) AND i.amount
