-- The exact 95th percentile of finite ledger amounts, and what lies above it.
WITH amounts AS (
    SELECT amount, isfraud, quantile_cont(amount, 0.95) OVER () AS threshold FROM balance_ledger WHERE isfinite(amount)
)
SELECT count(*) AS n, max(threshold) AS threshold, count(*) FILTER (amount > threshold) AS large_rows,
       count(*) FILTER (amount > threshold AND isfraud = 1) AS large_fraud_rows
FROM amounts
