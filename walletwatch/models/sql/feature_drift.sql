-- The population stability index of each categorical input against the month before.
WITH observations AS (
    SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month_start,
           unnest(['currency', 'transaction_type', 'channel', 'network', 'urban_rural']) AS feature,
           unnest([t.currency, t.transaction_type, t.channel, a.network, l.urban_rural]) AS value
    FROM wallet_transactions t
    JOIN fraud_labels f USING (transaction_id)
    JOIN accounts a ON a.account_id = t.sender_account_id
    JOIN customers c USING (customer_id)
    JOIN locations l USING (location_id)
    WHERE t.transaction_timestamp IS NOT NULL
), months AS (
    SELECT feature, month_start, count(*) AS row_count, lag(month_start) OVER in_order AS previous_month,
           lag(count(*)) OVER in_order AS previous_rows
    FROM observations
    GROUP BY feature, month_start
    WINDOW in_order AS (PARTITION BY feature ORDER BY month_start)
), shares AS (
    SELECT m.feature, m.month_start, m.previous_month, m.row_count,
           greatest(count(*) FILTER (o.month_start = m.month_start) / m.row_count, 0.0001) AS p,
           greatest(count(*) FILTER (o.month_start = m.previous_month) / m.previous_rows, 0.0001) AS q
    FROM months m
    JOIN observations o ON o.feature = m.feature AND o.month_start BETWEEN m.previous_month AND m.month_start
    GROUP BY m.feature, m.month_start, m.previous_month, m.row_count, m.previous_rows, o.value
)
SELECT feature, month_start, previous_month, row_count, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY 1, 2, 3, 4
