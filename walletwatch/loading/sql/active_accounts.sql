-- Active accounts with the size of their network's pool.
SELECT account_id, network, currency, nullif(count(network) OVER (PARTITION BY network), 0) AS pool_size
FROM accounts
WHERE account_status = 'active'
