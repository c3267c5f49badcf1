-- Category values that differ from a more common one only in case or outer spaces.
WITH spellings (table_name, column_name, spelling) AS (
    SELECT 'wallet_transactions', unnest(['currency', 'transaction_type', 'channel', 'status']),
           unnest([currency, transaction_type, channel, status])
    FROM wallet_transactions
    UNION ALL
    SELECT 'fraud_labels', unnest(['fraud_type', 'source']), unnest([fraud_type, source]) FROM fraud_labels
    UNION ALL
    SELECT 'accounts', unnest(['network', 'currency', 'account_status']), unnest([network, currency, account_status])
    FROM accounts
    UNION ALL
    SELECT 'locations', unnest(['province', 'urban_rural']), unnest([province, urban_rural]) FROM locations
    UNION ALL
    SELECT 'balance_ledger', 'type', type FROM balance_ledger
), counted AS (
    SELECT *, count(*) AS row_count FROM spellings WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first(spelling) OVER most_common_first AS usual_spelling
FROM counted
WINDOW most_common_first AS (
    PARTITION BY table_name, column_name, lower(regexp_replace(spelling, '^[\t\p{Zs}]+|[\t\p{Zs}]+$', '', 'g'))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
