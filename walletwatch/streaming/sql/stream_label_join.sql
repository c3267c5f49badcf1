-- Transactions paired with their verdicts.
SELECT transaction_id, sender_account_id, amount, currency, transaction_timestamp, is_fraud, fraud_type, source
FROM wallet_transactions JOIN fraud_labels USING (transaction_id)
