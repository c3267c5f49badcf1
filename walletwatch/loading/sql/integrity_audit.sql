-- Null and dangling keys on every link between warehouse tables.
WITH links (link, used, orphans) AS (
    SELECT 'wallet_transactions.sender_account_id', list(r.sender_account_id),
           list(r.sender_account_id) FILTER (k.account_id IS NULL)
    FROM wallet_transactions r LEFT JOIN accounts k ON k.account_id = r.sender_account_id
    UNION ALL
    SELECT 'wallet_transactions.receiver_account_id', list(r.receiver_account_id),
           list(r.receiver_account_id) FILTER (k.account_id IS NULL)
    FROM wallet_transactions r LEFT JOIN accounts k ON k.account_id = r.receiver_account_id
    UNION ALL
    SELECT 'wallet_transactions.device_id', list(r.device_id),
           list(r.device_id) FILTER (k.device_id IS NULL)
    FROM wallet_transactions r LEFT JOIN devices k ON k.device_id = r.device_id
    UNION ALL
    SELECT 'wallet_transactions.agent_id', list(r.agent_id),
           list(r.agent_id) FILTER (k.agent_id IS NULL)
    FROM wallet_transactions r LEFT JOIN agents k ON k.agent_id = r.agent_id
    UNION ALL
    SELECT 'wallet_transactions.transaction_id', list(r.transaction_id),
           list(r.transaction_id) FILTER (k.transaction_id IS NULL)
    FROM wallet_transactions r LEFT JOIN fraud_labels k ON k.transaction_id = r.transaction_id
    UNION ALL
    SELECT 'fraud_labels.transaction_id', list(r.transaction_id),
           list(r.transaction_id) FILTER (k.transaction_id IS NULL)
    FROM fraud_labels r LEFT JOIN wallet_transactions k ON k.transaction_id = r.transaction_id
    UNION ALL
    SELECT 'accounts.customer_id', list(r.customer_id),
           list(r.customer_id) FILTER (k.customer_id IS NULL)
    FROM accounts r LEFT JOIN customers k ON k.customer_id = r.customer_id
    UNION ALL
    SELECT 'devices.customer_id', list(r.customer_id),
           list(r.customer_id) FILTER (k.customer_id IS NULL)
    FROM devices r LEFT JOIN customers k ON k.customer_id = r.customer_id
    UNION ALL
    SELECT 'customers.location_id', list(r.location_id),
           list(r.location_id) FILTER (k.location_id IS NULL)
    FROM customers r LEFT JOIN locations k ON k.location_id = r.location_id
)
SELECT link, coalesce(len(used), 0) AS total_rows, coalesce(len(used) - list_count(used), 0) AS null_rows,
       coalesce(list_count(orphans), 0) AS orphan_rows, coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM links
