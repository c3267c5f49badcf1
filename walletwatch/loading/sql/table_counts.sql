-- Row count and key range of every warehouse table.
SELECT 'wallet_transactions' AS table_name, count(*) AS row_count,
       min(transaction_id) AS min_id, max(transaction_id) AS max_id
FROM wallet_transactions
UNION ALL SELECT 'fraud_labels', count(*), min(transaction_id), max(transaction_id) FROM fraud_labels
UNION ALL SELECT 'accounts', count(*), min(account_id), max(account_id) FROM accounts
UNION ALL SELECT 'customers', count(*), min(customer_id), max(customer_id) FROM customers
UNION ALL SELECT 'locations', count(*), min(location_id), max(location_id) FROM locations
UNION ALL SELECT 'devices', count(*), min(device_id), max(device_id) FROM devices
UNION ALL SELECT 'agents', count(*), min(agent_id), max(agent_id) FROM agents
