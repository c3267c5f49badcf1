-- Size, fraud count, fraud types and networks of the feed.
WITH lines AS (
    SELECT 'total' AS section, 'all' AS category, count(*) AS row_count FROM transactions_raw
    UNION ALL
    SELECT 'fraud', 'all', count(*) FROM transactions_raw WHERE is_fraud
    UNION ALL
    SELECT 'fraud_type', fraud_type, count(*) FROM transactions_raw WHERE is_fraud AND fraud_type IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'network', network, count(*) FROM transactions_raw WHERE network IS NOT NULL GROUP BY 2
), sized AS (
    SELECT *, (SELECT count(*) FROM transactions_raw) AS n FROM lines
)
SELECT section, category, row_count, ((20000 * row_count + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS share_pct,
       (row_number() OVER (PARTITION BY section ORDER BY row_count DESC, category))::INT AS position
FROM sized
