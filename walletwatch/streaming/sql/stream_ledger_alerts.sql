-- Ledger rows that empty their sender with an amount above the 95th percentile.
WITH amounts AS (
    SELECT *, quantile_cont(amount, 0.95) OVER () AS threshold FROM balance_ledger WHERE isfinite(amount)
)
SELECT step, type, nameorig, namedest, amount, threshold,
       ((step % 24 + 24) % 24 NOT BETWEEN 5 AND 21) IS TRUE AS is_peak_hour
FROM amounts
WHERE amount > threshold AND isfinite(oldbalanceorg) AND oldbalanceorg > 0 AND newbalanceorig = 0
